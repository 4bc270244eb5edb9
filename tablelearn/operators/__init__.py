"""DataFrame operators: ranking and sampling, profiling, cleaning, scaling, models and metrics."""
