"""Arrow UDF helpers for applying NumPy functions to a column of small matrices."""

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_matrices(list_array: pa.ListArray, num_cols: int) -> Iterator[np.ndarray]:
    """Yield each list in ``list_array`` as a row-major matrix with ``num_cols`` columns, converting NULL to NaN."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    offsets = list_array.offsets.to_numpy()
    for start, end in zip(offsets, offsets[1:]):
        yield values[start:end].reshape(-1, num_cols)


def matrix_udf(
    func: Callable[..., Any], num_cols: int, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's matrix and the values of any additional columns.

    ``func`` returns a dict for a STRUCT and a NumPy array for an ARRAY. NaN is converted to NULL.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        arguments = zip(
            iter_matrices(columns[0], num_cols),
            *(column.to_pylist() for column in columns[1:])
        )
        with np.errstate(all="ignore"):
            return pa.array(
                [func(*row) for row in arguments], arrow_type, from_pandas=True
            )

    return arrow_udf(apply, spark_type)


register_module_by_value(__name__)
