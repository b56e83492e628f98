"""Column expressions and in-task numeric kernels."""

from pyspark import cloudpickle


def ship_by_value(module) -> None:
    """Serialise a kernel module's functions with the tasks that use them,
    so executors need only NumPy and pandas, not this package."""
    cloudpickle.register_pickle_by_value(module)
