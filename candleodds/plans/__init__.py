"""End-to-end batch jobs. Each reads a ``Dataset``, publishes to an ``Outputs`` folder and can be rerun safely."""
