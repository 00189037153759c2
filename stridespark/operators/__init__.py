"""DataFrame -> DataFrame building blocks of the jobs in ``stridespark.plans``."""
