"""DataFrame -> DataFrame building blocks of the loads, rules and report."""
