"""The feature dictionary: one row per feature with its level and unknown codes.

The stored form has a list literal of unknown codes per feature, written by
hand and therefore dirty: ``[-1,9]``, ``[-1, 9]``, ``['-1','XX']`` and trailing
carriage returns all occur.  Parsing happens in Spark expressions; the parsed
dictionary has one row per feature and never grows with the person tables, so
collecting it to build column expressions is bounded by the table width.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters stripped from each item of an unknown-code list literal.
_ITEM_STRIP = "[\\s'\"\\r]"


def parse_code_list(text: Column) -> Column:
    """Turn a list literal such as ``['-1', 'XX']`` into ``array<string>``.

    Brackets are removed, the text is split at commas, every item is stripped
    of white space, quotes and carriage returns, and empty items are dropped.
    ``[]`` gives an empty array, never null.
    """
    body = F.regexp_replace(text, r"[\[\]]", "")
    items = F.transform(F.split(body, ","),
                        lambda s: F.regexp_replace(s, f"^{_ITEM_STRIP}+|{_ITEM_STRIP}+$", ""))
    return F.filter(items, lambda s: F.length(s) > 0)


def parse_dictionary(raw: DataFrame) -> DataFrame:
    """Typed dictionary from the stored ``(position, feature, level, unknown_codes)`` table."""
    codes = parse_code_list(F.col("unknown_codes"))
    return raw.select(
        F.col("position").cast("int").alias("position"),
        F.regexp_replace("feature", r"^\s+|\s+$", "").alias("feature"),
        F.regexp_replace("level", r"^\s+|\s+$", "").alias("level"),
        codes.alias("unknown_codes"),
        F.size(codes).cast("int").alias("n_codes"),
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a dictionary stored as Parquet."""
    return parse_dictionary(spark.read.parquet(path))


def read_dictionary_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a headerless ``feature;level;codes`` text file, keeping line order.

    The file is read whole so that ``posexplode`` can number the lines; the
    dictionary is a few hundred lines, one per feature.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    lines = lines.filter(F.length(F.regexp_replace("line", r"\s", "")) > 0)
    parts = F.split(F.col("line"), sep, 3)
    raw = lines.select(
        (F.col("pos") + 1).alias("position"),
        parts.getItem(0).alias("feature"),
        parts.getItem(1).alias("level"),
        parts.getItem(2).alias("unknown_codes"),
    )
    return parse_dictionary(raw)


@dataclass(frozen=True)
class FeatureSpec:
    position: int
    feature: str
    level: str
    unknown_codes: tuple[str, ...] = field(default_factory=tuple)

    @property
    def kind(self) -> str:
        return self.level.strip().lower()


class FeatureDictionary:
    """The parsed dictionary held on the driver, in position order."""

    def __init__(self, specs: list[FeatureSpec]):
        self.specs = sorted(specs, key=lambda s: s.position)
        self._by_name = {s.feature: s for s in self.specs}

    @classmethod
    def from_frame(cls, parsed: DataFrame) -> "FeatureDictionary":
        rows = parsed.select("position", "feature", "level", "unknown_codes").collect()
        return cls([FeatureSpec(r.position, r.feature, r.level, tuple(r.unknown_codes or ()))
                    for r in rows])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureDictionary":
        return cls.from_frame(read_dictionary(spark, path))

    @property
    def features(self) -> list[str]:
        return [s.feature for s in self.specs]

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def __getitem__(self, name: str) -> FeatureSpec:
        return self._by_name[name]

    def codes(self, name: str) -> tuple[str, ...]:
        spec = self._by_name.get(name)
        return spec.unknown_codes if spec else ()

    def of_kind(self, *kinds: str) -> list[str]:
        wanted = {k.lower() for k in kinds}
        return [s.feature for s in self.specs if s.kind in wanted]

    def present_in(self, columns) -> list[str]:
        cols = set(columns)
        return [f for f in self.features if f in cols]

    def missing_from(self, columns) -> list[str]:
        cols = set(columns)
        return [f for f in self.features if f not in cols]
