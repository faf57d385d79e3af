"""The fitted cleaning as a Spark ML model that can be saved and applied to later cohorts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import recode
from ..functions.codes import null_unknown
from ..operators.fitted import clip_expr, collect_by_feature
from ..sources.dictionary import FeatureDictionary
from .selection import recoded

LOG_SCALED = {"households_active": 2.0}  # skewed counts and the offset of their logarithm


def encoded(df: DataFrame) -> DataFrame:
    """Recode texts, split mixed features and take logarithms of skewed counts of a nulled cohort."""
    return recoded(df).withColumns({c: recode.log_offset(F.col(c), offset)
                                    for c, offset in LOG_SCALED.items() if c in df.columns})


class CleaningModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Nulls unknown codes, encodes, clips, fills and standardises with values learned once.

    ``transform`` needs the features' source columns, keeps columns that are no features
    of the dictionary (label, cohort) and the person key, and returns every
    learned feature as a double without nulls.  It keeps all rows.
    """

    codes = Param(Params._dummy(), "codes", "unknown codes of each dictionary feature")
    features = Param(Params._dummy(), "features", "lo, hi, fill, mean, std and constant of each feature, in order")

    @classmethod
    def of(cls, fd: FeatureDictionary, features: Iterable[str], fences: DataFrame, fills: DataFrame,
           scaler: DataFrame) -> CleaningModel:
        """The model of fitted tables with one row per feature."""
        learned: dict[str, dict] = {f: {} for f in features}
        for table, columns in ((fences, ["lo", "hi"]), (fills, ["fill"]), (scaler, ["mean", "std", "constant"])):
            for feature, values in collect_by_feature(table, columns).items():
                if feature in learned:
                    learned[feature] |= values
        return cls()._set(codes={f: list(fd.codes(f)) for f in fd.features}, features=learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes, learned = self.getOrDefault(self.codes), self.getOrDefault(self.features)
        df = encoded(dataset.select(*[null_unknown(f.name, f.dataType, codes[f.name]) if f.name in codes
                                      else F.col(f.name) for f in dataset.schema]))
        kept = [c for c in dataset.columns if c not in codes or c == "person_id"]
        out = []
        for name, values in learned.items():
            x = F.coalesce(clip_expr(name, values.get("lo"), values.get("hi")), F.lit(values.get("fill")), F.lit(0.0))
            flat = values["constant"] or not values["std"]
            out.append((F.lit(0.0) if flat else (x - F.lit(values["mean"])) / F.lit(values["std"])).alias(name))
        return df.select(*kept, *out)
