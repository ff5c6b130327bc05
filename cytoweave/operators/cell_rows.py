"""A compact shuffle format for counts: a few rows per cell, at about three bytes per count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from cytoweave.arrow import KernelOutput, map_chunks
from cytoweave.dataset import Dataset
from cytoweave.functions.columns import get_schema_ddl, get_type_ddl
from cytoweave.runtime import collect_bounded

PACK_CHUNK_ROWS = 100_000


@dataclass(frozen=True)
class FeatureIndex:
    """A dictionary encoding of the `feature_key` column. Each feature is shuffled as its index into `names`.

    `names` holds the distinct values in ascending order. `n_rows` is the number of count rows scanned, including those
    of cells missing from the metadata.
    """

    feature_key: str
    names: pa.Array
    n_rows: int = 0

    @classmethod
    def of(cls, dataset: Dataset) -> FeatureIndex:
        features = dataset.count_rows.groupBy(dataset.feature_key).count()
        rows_per_feature = dict(collect_bounded(features, "genes"))
        names = pa.array(
            list(rows_per_feature), to_arrow_type(features.schema[0].dataType)
        )
        return cls(dataset.feature_key, names.sort(), sum(rows_per_feature.values()))

    @property
    def number_type(self) -> pa.DataType:
        return pa.int16() if len(self.names) <= 1 << 15 else pa.int32()

    def gathered(self, counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Aggregate each chunk of `counts_df` into one row per cell, without a shuffle.

        Summed counts are stored in maps keyed by feature index: ``_small`` for those that fit in a byte and ``_large``
        for the rest.
        """
        index_type = from_arrow_type(self.number_type).simpleString()
        umis_type = (
            "double"
            if get_type_ddl(counts_df, "umis") in ("float", "double")
            else "bigint"
        )
        schema = f"{get_schema_ddl(counts_df, key)}, _small map<{index_type}, tinyint>, _large map<{index_type}, {umis_type}>"
        kernel = partial(
            _pack_counts_by_cell,
            key=list(key),
            names=self.names,
            number_type=self.number_type,
        )
        input_df = counts_df.select(
            *key, F.col(self.feature_key).alias("feature"), "umis"
        )
        return map_chunks(input_df, kernel, schema, PACK_CHUNK_ROWS)

    def spread(self, packed_df: DataFrame) -> DataFrame:
        """Explode the output of `gathered` to one row per count, with ``_number``, ``umis`` and the other columns."""
        maps_df = packed_df.withColumn(
            "_counts", F.explode(F.array("_small", "_large"))
        ).drop("_small", "_large")
        return maps_df.select("*", F.explode("_counts").alias("_number", "umis")).drop(
            "_counts"
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the index ``_number`` with the feature name, using a broadcast join to preserve partitioning."""
        lookup = pa.table(
            {
                "_number": pa.array(range(len(self.names)), self.number_type),
                self.feature_key: self.names,
            }
        )
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(lookup)), "_number"
        ).drop("_number")


def _pack_counts_by_cell(
    chunk: pa.Table, key: list[str], names: pa.Array, number_type: pa.DataType
) -> KernelOutput:
    encoded = chunk.append_column(
        "_number", pc.index_in(chunk["feature"], names).cast(number_type)
    )
    summed = encoded.group_by([*key, "_number"], use_threads=False).aggregate(
        [("umis", "sum")]
    )
    per_cell = summed.group_by(key, use_threads=False).aggregate(
        [("_number", "list"), ("umis_sum", "list")]
    )
    columns = {name: per_cell[name].combine_chunks() for name in per_cell.column_names}
    feature_idx = columns["_number_list"]
    umis = columns["umis_sum_list"].values

    def to_map_array(mask: np.ndarray, value_type: pa.DataType) -> pa.Array:
        offsets = np.append(0, np.cumsum(mask))[feature_idx.offsets.to_numpy()].astype(
            np.int32
        )
        return pa.MapArray.from_arrays(
            offsets, feature_idx.values.filter(mask), umis.filter(mask).cast(value_type)
        )

    values = umis.to_numpy(zero_copy_only=False)
    is_small = values == np.floor(values.clip(1, np.iinfo(np.int8).max))
    yield {
        **columns,
        "_small": to_map_array(is_small, pa.int8()),
        "_large": to_map_array(~is_small, umis.type),
    }
