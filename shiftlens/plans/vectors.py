"""Daily feature vectors (worker, business, worker-business) and the daily run.

A vector is the feature sets of one clock joined on their key, stamped with
``key``, ``date`` (the feature date) and ``invocation_uuid`` (the run id), and
appended to a snapshot table partitioned by date and run. The worker-log
rollup behind four of the feature sets is computed once per run and shared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.clock import Clock
from shiftlens.config import DEFAULT_CONFIG, FeatureConfig
from shiftlens.operators.joins import assemble_features
from shiftlens.plans import clickstream, events, profile
from shiftlens.sources.tables import Sources

WORKER_KEY = "id_worker_id"


def _features(df: DataFrame, drop: list[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def stamp(df: DataFrame, key: F.Column, clock: Clock, run_id: str) -> DataFrame:
    """Put key, date and run id in front of a feature frame."""
    return df.select(key.alias("key"), clock.ds.alias("date"), F.lit(run_id).alias("invocation_uuid"), "*")


@dataclass
class WorkerParts:
    sessions: DataFrame
    upcoming: DataFrame
    history: DataFrame
    profile: DataFrame
    quiz: DataFrame
    experience: DataFrame

    def as_list(self) -> list[DataFrame]:
        return [self.sessions, self.upcoming, self.history, self.profile, self.quiz, self.experience]


def worker_parts(src: Sources, clock: Clock, cfg: FeatureConfig = DEFAULT_CONFIG,
                 flags: DataFrame | None = None) -> WorkerParts:
    """The six worker feature sets for one clock, sharing one worker-log rollup."""
    flags = flags if flags is not None else events.shift_event_flags(src.worker_log)
    return WorkerParts(
        sessions=clickstream.session_features(src.app_events, clock, cfg),
        upcoming=events.worker_upcoming(src, clock, "as_defined", flags),
        history=events.worker_history(src, clock, False, flags),
        profile=profile.worker_profile(src, clock),
        quiz=profile.quiz_features(src, clock),
        experience=profile.experience_features(src, clock))


def worker_vector(parts: WorkerParts, clock: Clock, run_id: str) -> DataFrame:
    """Active workers (profile status exactly 'active') with the session, upcoming,
    history, profile, quiz and experience features in that order."""
    spine = parts.profile.where(F.col("mc_worker_status") == "active").select(WORKER_KEY)
    pieces = [p.drop("ds") for p in parts.as_list()]
    joined = assemble_features(spine, pieces, [WORKER_KEY])
    cols = [c for p in pieces for c in p.columns if c != WORKER_KEY]
    return stamp(joined.select(WORKER_KEY, *cols), F.col(WORKER_KEY), clock, run_id).drop(WORKER_KEY)


def business_vector(features: DataFrame, clock: Clock, run_id: str) -> DataFrame:
    """The business features keyed by business id."""
    body = features.select("id_business_id", *_features(features, ["id_business_id", "ds"]))
    return stamp(body, F.col("id_business_id"), clock, run_id).drop("id_business_id")


def pair_vector(history: DataFrame, upcoming: DataFrame, clock: Clock, run_id: str) -> DataFrame:
    """Pair history rows with their upcoming counters (NULL when the pair has no
    future shift), keyed ``worker_business``. Pairs with only future shifts are absent."""
    keys = ["id_worker_id", "id_business_id", "mc_business_region"]
    up = upcoming.drop("ds")
    joined = history.drop("ds").join(up, keys, "left")
    key = F.concat(F.col("id_worker_id").cast("string"), F.lit("_"), F.col("id_business_id").cast("string"))
    future = [c for c in up.columns if c not in keys]
    past = [c for c in history.columns if c not in keys + ["ds"]]
    return stamp(joined.select(*keys, *future, *past), key, clock, run_id).drop(*keys)
