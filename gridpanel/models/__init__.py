"""Price, generation and weather models. Row-level work runs in Spark; only parameters are collected to the driver."""
