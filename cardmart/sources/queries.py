"""The database export, exposed as a query with the `(spark, data_dir)` signature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.schema import TRANSACTIONS
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Warehouse
