"""Field texts of events, as rules see them.

A rule reads top-level keys of an event by literal name (``geo.country`` is a
key, not a path).  :func:`with_event_fields` parses each record once, in an
Arrow-batched pandas UDF, and adds one struct column holding a ``parsed`` flag
and the text of every requested key.  All rule logic then runs on those
string columns inside the JVM.

:class:`RowFields` gives the same view of a structured row, so rules also run
over ordinary tables.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rulestream.functions.conditions import float32_sql
from rulestream.functions.jsontext import JsonReader, event_fields
from rulestream.session import parallelism_for

FIELDS_COL = "_fields"
# A parse task is worth spreading out for about this much (compressed) input:
# parsing and matching cost about half a second per megabyte on one core.
BYTES_PER_PARSE_TASK = 128 * 1024
# Where tasks would get more than this, their number is left to the size of the shuffle.
MOST_BYTES_PER_PARSE_TASK = 8 * 1024 * 1024


class EventFields:
    """Resolves a rule key to its field-text column in the struct added by :func:`with_event_fields`.

    Serves both as a Column lookup (``fields(key)``) and as the SQL resolver
    that compiled conditions use; keys compared as numbers also get a column
    with their 32-bit value, computed once per record.
    """

    def __init__(self, keys: list[str], col_name: str = FIELDS_COL, numeric: Iterable[str] = (),
                 records_distinct: bool = False):
        self.keys = list(keys)
        self.col_name = col_name
        self._index = {k: i for i, k in enumerate(self.keys)}
        self.numeric = sorted(set(numeric))
        # True when copies of redelivered records were already dropped before parsing.
        self.records_distinct = records_distinct

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop rows that came from copies of one record, unless the input was already distinct.

        Copies are equal in every column, so what they produce is equal too,
        and a plain distinct (a hash aggregate with a map-side step) suffices.
        """
        return df if self.records_distinct else df.distinct()

    @property
    def parsed(self) -> Column:
        return F.col(self.col_name)["parsed"]

    def __call__(self, key: str) -> Column:
        return F.col(self.col_name)[f"f{self._index[key]}"]

    def text_sql(self, key: str) -> str:
        return f"`{self.col_name}`.`f{self._index[key]}`"

    def text_sql_parsed(self) -> str:
        return f"`{self.col_name}`.`parsed`"

    def number_sql(self, key: str) -> str:
        return f"`{self.col_name}_n{self._index[key]}`"

    def add_numbers(self, df: DataFrame) -> DataFrame:
        for key in self.numeric:
            df = df.withColumn(f"{self.col_name}_n{self._index[key]}", F.expr(float32_sql(self.text_sql(key))))
        return df


def _fields_udf(keys: list[str]):
    schema = StructType(
        [StructField("parsed", BooleanType(), False)]
        + [StructField(f"f{i}", StringType(), True) for i in range(len(keys))]
    )

    @pandas_udf(schema)
    def extract(content: pd.Series) -> pd.DataFrame:
        reader = JsonReader()
        parsed = []
        cols = [[] for _ in keys]
        for text in content:
            ok, values = event_fields(text, keys, reader)
            parsed.append(ok)
            for c, v in zip(cols, values):
                c.append(v)
        data = {"parsed": parsed}
        for i, c in enumerate(cols):
            data[f"f{i}"] = pd.Series(c, dtype=object)
        return pd.DataFrame(data)

    return extract


def with_event_fields(df: DataFrame, keys: Iterable[str], content_col: str = "content",
                      col_name: str = FIELDS_COL, numeric: Iterable[str] = (),
                      distinct: bool = False) -> tuple[DataFrame, EventFields]:
    """Parse ``content`` once and add the field texts of ``keys``.

    Field text: ``""`` for a missing key, ``"null"`` for JSON null, a string's
    decoded value, or the source text of any other value (numbers keep their
    exact form).  A repeated key counts at its first occurrence.  When the
    record is not one JSON object, ``parsed`` is false and every text is NULL.
    With ``distinct``, copies of redelivered records are dropped first.
    """
    numeric = set(numeric)
    keys = sorted(set(keys) | numeric)
    df, deduped = spread(df, distinct)
    fields = EventFields(keys, col_name, numeric, records_distinct=deduped)
    df = df.withColumn(col_name, _fields_udf(keys)(F.col(content_col)))
    return fields.add_numbers(df), fields


def spread(df: DataFrame, distinct: bool = False) -> tuple[DataFrame, bool]:
    """Spread a batch input over the cores before per-record parsing.

    A scan of few, large row groups yields fewer tasks than the cluster has
    cores; parsing is the costly step, so such an input is first spread by
    record identity, into about one task per 128 kB up to the core count,
    and copies of redelivered records are dropped on the way (the flag says
    so).  Small inputs, inputs that already have enough partitions, and
    streams are left as they are, unless ``distinct`` asks for the copies of a
    batch to be dropped here: what follows then never shuffles the text again.
    Large inputs are cut by their size, not by the core count, so that a task's
    share of the text stays small.
    """
    if df.isStreaming:
        return df, False
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = parallelism_for(df, BYTES_PER_PARSE_TASK, cores)
    if distinct:
        by_size = wanted == 1 or parallelism_for(df, MOST_BYTES_PER_PARSE_TASK, cores + 1) > cores
        return df.repartition(*([] if by_size else [wanted]), "partition_id", "record_offset").distinct(), True
    if df.rdd.getNumPartitions() >= wanted:
        return df, False
    if {"partition_id", "record_offset"} <= set(df.columns):
        # Hash by record identity: copies of a redelivered record meet in one
        # task and are dropped there, before parsing, with no second shuffle.
        return df.repartition(wanted, "partition_id", "record_offset").distinct(), True
    return df.repartition(wanted), False


def _text_of(col: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    elif isinstance(dtype, DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, BooleanType):
        text = F.when(col, "true").otherwise("false")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("null"))


class RowFields:
    """Rule view of a structured row: each column is a top-level key.

    Field text: strings are themselves, numbers their plain decimal text,
    timestamps ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, and NULL is ``"null"``.
    A key that is not a column reads as missing (``""``).
    """

    def __init__(self, df: DataFrame, keys: Iterable[str], numeric: Iterable[str] = (), prefix: str = "_row"):
        self.types = {f.name: f.dataType for f in df.schema.fields}
        self.keys = sorted(set(keys) | set(numeric))
        self.numeric = sorted(set(numeric))
        self.prefix = prefix
        self._index = {k: i for i, k in enumerate(self.keys)}

    def text_sql(self, key: str) -> str:
        return f"`{self.prefix}_t{self._index[key]}`"

    def number_sql(self, key: str) -> str:
        return f"`{self.prefix}_n{self._index[key]}`"

    def add_columns(self, df: DataFrame) -> DataFrame:
        for key in self.keys:
            dtype = self.types.get(key)
            text = _text_of(F.col(f"`{key}`"), dtype) if dtype is not None else F.lit("")
            df = df.withColumn(f"{self.prefix}_t{self._index[key]}", text)
        for key in self.numeric:
            df = df.withColumn(self.number_sql(key).strip("`"), F.expr(float32_sql(self.text_sql(key))))
        return df
