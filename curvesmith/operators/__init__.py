"""DataFrame operators that work on many curves at once.

Modules: ``knots`` (gather a curve's quoted points), ``interpolate`` (linear, log-linear
and not-a-knot spline fits, extrapolation), ``smooth`` (moving average, exponential,
Savitzky-Golay, smoothing spline, Kalman; year-on-year rates), ``calendar`` (business
calendars and business-day shifts, payment schedules), ``quality`` (checks, scorecards,
gates), ``profile`` (extents, column profiles, histograms, category counts, correlations,
fit and curve metrics), ``curve_checks`` (audits of delivered curves), ``pivot`` (monthly
wide views), ``combine`` (month joins), ``monitor`` (alerts, grades, retention, run
metrics) and ``quotes`` (deduplication, latest restatements, load delays).
"""
