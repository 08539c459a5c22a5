"""End-to-end forecasting jobs and the named queries built on the operators."""
