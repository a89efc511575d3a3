"""Estimate the probability of a signature failure by channel, hour of day and station.

The national failure rate is refined at three levels: channel, channel and hour, and station.
Each level multiplies the odds by the ratio of observed to expected failures in the group, shrunk
toward 1 for small groups. The factors are directly interpretable, e.g. "this station fails five
times as often as expected for its channels and hours".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.core.joins import broadcast_if_small
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.core.tables import BatchFolder
from tallyhall.functions.basics import total
from tallyhall.functions.times import HOUR, parse_instant, period_index
from tallyhall.models.evaluation import deterministic_sum
from tallyhall.operators.integrity import STATION_KEYS, has_station_key
from tallyhall.schemas import DOUBLE, LONG, TEXT, struct

# Each level's key schema and prior strength: the number of failures at which a group's own data outweighs
# the previous level. Stations get a weaker prior because a faulty one deviates far more than an hour does.
_FEATURE_LEVELS = {
    "channel": (struct(channel=TEXT), 5.0),
    "channel_hour": (struct(channel=TEXT, hour=LONG), 10.0),
    "station": (struct(**dict.fromkeys(STATION_KEYS, TEXT)), 2.0),
}
_NATIONAL_RATE_SCHEMA = struct(rate=DOUBLE)
_MIN_RISK = 1e-9
_ROC_BINS = 100_000


def signature_failed() -> Column:
    """Return the label column: true when ``signature_ok`` is false or null."""
    return ~F.col("signature_ok").eqNullSafe(True)


@dataclass(frozen=True)
class SignatureRiskModel:
    """The national failure rate and one table of odds factors per feature level."""

    national_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def train(cls, votes: DataFrame, model_dir: str) -> "SignatureRiskModel":
        """Fit the model on the votes, save it to ``model_dir`` and return it."""
        spark = votes.sparkSession
        counts = _with_hour(votes).groupBy("channel", "hour", *STATION_KEYS)
        counts = counts.agg(
            F.count("*").alias("votes"),
            F.count_if(signature_failed()).alias("failures"),
        )
        with scratch_folder(spark, "risk") as scratch_dir:
            materialized_counts = materialize(counts, f"{scratch_dir}/cells")
            BatchFolder(spark, model_dir).commit(
                lambda path: cls._fit(materialized_counts, path), full=True
            )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SignatureRiskModel":
        """Load the latest model saved in ``model_dir``."""
        path = BatchFolder(spark, model_dir).latest_path()
        factors = {
            level: spark.read.schema(struct(*key_schema, factor=DOUBLE)).parquet(
                f"{path}/{level}"
            )
            for level, (key_schema, _) in _FEATURE_LEVELS.items()
        }
        return cls(
            spark.read.schema(_NATIONAL_RATE_SCHEMA)
            .parquet(f"{path}/national")
            .first()
            .rate,
            factors,
        )

    def score(self, votes: DataFrame) -> DataFrame:
        """Add a ``risk`` column, strictly between 0 and 1. Null or unseen groups do not affect the score."""
        return self._with_risk(_with_hour(votes)).select(*votes.columns, "risk")

    def quality(self, votes: DataFrame) -> DataFrame:
        """Return one row with the ROC AUC, the log loss and the baseline log loss of the national rate."""
        failed = signature_failed()

        def sum_log_loss(risk: Column) -> Column:
            return F.sum(-F.log(F.when(failed, risk).otherwise(1 - risk)))

        bins = self.score(votes).groupBy(
            F.floor(F.col("risk") * _ROC_BINS).alias("bin")
        )
        bin_stats = bins.agg(
            F.count_if(failed).cast("double").alias("failed"),
            F.count_if(~failed).cast("double").alias("passed"),
            sum_log_loss(F.col("risk")).alias("loss"),
            sum_log_loss(F.lit(self.national_rate)).alias("national_loss"),
        )
        passed_below = (
            F.sum("passed").over(Window.partitionBy().orderBy("bin"))
            - F.col("passed") / 2
        )
        num_votes = F.sum("failed") + F.sum("passed")
        return bin_stats.withColumn("in_order", F.col("failed") * passed_below).agg(
            F.zeroifnull(num_votes).cast("long").alias("votes"),
            F.try_divide(F.sum("in_order"), F.sum("failed") * F.sum("passed")).alias(
                "roc_auc"
            ),
            (F.sum("loss") / num_votes).alias("log_loss"),
            (F.sum("national_loss") / num_votes).alias("national_log_loss"),
        )

    @classmethod
    def _fit(cls, counts: DataFrame, path: str) -> None:
        rate = (total("failures") + 0.5) / (total("votes") + 1)
        model = cls(
            materialize(counts.agg(rate.alias("rate")), f"{path}/national")
            .first()
            .rate,
            {},
        )
        for level, (key_schema, prior_failures) in _FEATURE_LEVELS.items():
            level_counts = (
                counts.filter(has_station_key()) if level == "station" else counts
            )
            groups = model._with_risk(level_counts).groupBy(*key_schema.names)
            factors = groups.agg(_smoothed_odds_ratio(prior_failures).alias("factor"))
            model.factors[level] = materialize(factors, f"{path}/{level}")

    def _with_risk(self, df: DataFrame) -> DataFrame:
        odds = F.lit(self.national_rate / (1 - self.national_rate))
        for level, factors in self.factors.items():
            lookup = broadcast_if_small(
                factors.withColumnRenamed("factor", f"{level}_factor")
            )
            df = df.join(lookup, factors.drop("factor").columns, "left")
            odds = odds * F.coalesce(f"{level}_factor", F.lit(1.0))
        risk = F.least(
            F.greatest(odds / (1 + odds), F.lit(_MIN_RISK)), F.lit(1 - _MIN_RISK)
        )
        return df.withColumn("risk", risk)


def _with_hour(votes: DataFrame) -> DataFrame:
    return votes.withColumn(
        "hour", F.pmod(period_index(parse_instant("event_time"), HOUR), F.lit(24))
    )


def _smoothed_odds_ratio(prior_failures: float) -> Column:
    """Return an aggregate expression for the odds ratio of a group's smoothed and expected failure rates."""
    votes = F.sum("votes")
    failures = F.sum("failures")
    expected_rate = deterministic_sum(F.col("votes") * F.col("risk")) / votes
    expected_odds = expected_rate / (1 - expected_rate)
    smoothed_odds = (failures + prior_failures) / (
        votes - failures + prior_failures / expected_odds
    )
    return smoothed_odds / expected_odds
