"""Features and observations for the coaching agent, which takes one step per workout event.

Steps are split into fixed-length episodes. Only step numbering needs a user's full history;
downstream work is partitioned by episode, so groups stay small even when user activity is skewed.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from pulseloom.operators.as_of import as_of_join
from pulseloom.operators.timeline import Timeline, running_last
from pulseloom.sources import files
from pulseloom.sources.schemas import (
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    Table,
)
from pulseloom.sources.tables import (
    DataDir,
    Facts,
    find_table,
    read_facts,
    read_table,
    union_all,
)
from pulseloom.workspace import new_scratch_path, materialize

# Maps each rolling mean feature to its source event column.
VITALS = {"avg_hr": "heart_rate_bpm", "avg_step": "step_increment"}

# Maps each wellness signal to its source table and column.
SIGNALS = {
    "exertion": (FEEDBACK_EVENTS, "perceived_exertion"),
    "sleep_quality": (SLEEP_SESSIONS, "quality"),
    "nutrition_score": (NUTRITION_LOGS, "nutrition_score"),
}

FEATURES = (*VITALS, *SIGNALS)

AGENT_FEATURES = Table(
    "agent_features",
    {
        "user_id": "string",
        "step": "bigint",
        "seq": "bigint",
        "event_ts": "timestamp",
        "episode": "bigint",
        "episode_step": "bigint",
        **dict.fromkeys(FEATURES, "double"),
    },
)
_HORIZON_METADATA_FILE = "_horizon.json"


@dataclass(frozen=True)
class HorizonSettings:
    """Window size for rolling means and observations, and episode length, both in steps."""

    window: int = 30
    episode_length: int = 100


def episode_window() -> WindowSpec:
    return Window.partitionBy("user_id", "episode").orderBy("step")


def _build_arrival_timeline(events: DataFrame) -> Timeline:
    return Timeline.of(events, ["user_id"], ["seq"], drop_copies=True)


def _compute_rolling_means(timeline: Timeline, window: int) -> DataFrame:
    readings = {name: col(column) for name, column in VITALS.items()}
    return (
        timeline.trailing_sums(window, "step", **readings)
        .to_frame()
        .withColumn("window_size", least("step", lit(window)))
        .withColumns({name: col(name) / col("window_size") for name in VITALS})
    )


def with_rolling_vitals(events: DataFrame, window: int) -> DataFrame:
    """Deduplicate events, number them per user in arrival order as ``step``, and add ``VITALS``.

    Vitals are rolling means over the last ``window_size`` events, with null readings counted as 0.
    """
    return _compute_rolling_means(_build_arrival_timeline(events), window)


def extract_signal_readings(facts: Facts) -> DataFrame:
    """Return one row per valid signal reading, with the other signals null. Supports streaming."""
    return union_all(
        [
            facts[table]
            .filter(
                f"user_id IS NOT NULL AND {table.time} IS NOT NULL AND {column} IS NOT NULL"
            )
            .selectExpr(
                "user_id",
                f"unix_micros({table.time}) AS at",
                "seq",
                f"CAST({column} AS DOUBLE) AS {name}",
            )
            for name, (table, column) in SIGNALS.items()
        ]
    )


def select_step_events(events: DataFrame) -> DataFrame:
    """Select the agent's columns from fitness events with a non-null user. Supports streaming."""
    return events.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "unix_micros(event_ts) AS at", "seq", *VITALS.values()
    )


def enrich_steps(
    steps: DataFrame,
    readings: DataFrame,
    horizon: HorizonSettings,
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign numbered steps to episodes and as-of join the latest signals on event time."""
    latest_signals = {name: running_last(col(name)) for name in SIGNALS}
    return as_of_join(
        steps, readings, ["user_id"], latest_signals, probes_like=like
    ).selectExpr(
        "user_id",
        "step",
        "seq",
        "timestamp_micros(at) AS event_ts",
        f"(step - 1) div {horizon.episode_length} AS episode",
        f"(step - 1) % {horizon.episode_length} + 1 AS episode_step",
        *VITALS,
        *(f"coalesce({name}, 0) AS {name}" for name in SIGNALS),
    )


def build_features(
    facts: Facts, horizon: HorizonSettings = HorizonSettings()
) -> DataFrame:
    """Build one row per step with rolling vitals in arrival order and signals as of event time."""
    events = select_step_events(facts[FITNESS_EVENTS])
    timeline = _build_arrival_timeline(events)
    steps = _compute_rolling_means(timeline, horizon.window).select(
        "user_id", "at", "seq", "step", *VITALS
    )
    if timeline.is_sliced:
        # Materialize the steps: the as-of join is also sliced and would otherwise recompute them.
        events = steps = materialize(steps, "steps")
    return enrich_steps(steps, extract_signal_readings(facts), horizon, like=events)


def read_features(
    spark: SparkSession, data_dir: DataDir, horizon: HorizonSettings
) -> DataFrame:
    """Read the stored ``agent_features`` table, or compute the features if it does not exist.

    Raises ``ValueError`` if the table was written with different horizon settings.
    """
    paths = find_table(spark, data_dir, AGENT_FEATURES)
    if not paths:
        return build_features(read_facts(spark, data_dir), horizon)
    for metadata_path in (f"{path}/{_HORIZON_METADATA_FILE}" for path in paths):
        metadata = (
            json.loads(files.read_text(spark, metadata_path))
            if files.exists(spark, metadata_path)
            else {}
        )
        if HorizonSettings(**metadata) != horizon:
            raise ValueError(
                f"The stored features are for {HorizonSettings(**metadata)}, not {horizon}."
            )
    return read_table(spark, data_dir, AGENT_FEATURES)


def pack_episodes(features: DataFrame) -> DataFrame:
    """Aggregate to one row per episode, with its ``steps`` and flattened feature ``vectors``."""
    vector = array(*FEATURES).cast("array<float>").alias("vector")
    return (
        features.groupBy("user_id", "episode")
        .agg(sort_array(collect_list(struct("step", vector))).alias("rows"))
        .selectExpr(
            "user_id",
            "episode",
            "rows.step AS steps",
            "flatten(rows.vector) AS vectors",
        )
    )


def stack_observations(features: DataFrame, window: int) -> DataFrame:
    """Stack the episode's last ``window`` vectors per step, oldest first, left-padded with zeros.

    Slicing one padded array per episode avoids collecting a separate window for every step.
    """
    num_features = len(FEATURES)
    padding = array_repeat(lit(0).cast("float"), (window - 1) * num_features)
    observation = F.slice(
        "padded", col("position") * num_features + 1, window * num_features
    )
    return (
        pack_episodes(features)
        .withColumn("padded", concat(padding, "vectors"))
        .select("*", posexplode_outer("steps").alias("position", "step"))
        .select("user_id", "step", "episode", observation.alias("observation"))
    )


def agent_features(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Write the agent's feature table: rolling vitals and latest signals at every workout event.

    Other agent jobs reuse this table when ``output_dir`` is one of their data directories.
    """
    output_dir = output_dir or new_scratch_path(spark, "agent")
    with files.replacing(spark, f"{output_dir}/{AGENT_FEATURES.name}") as staging_dir:
        build_features(read_facts(spark, data_dir), horizon).write.parquet(staging_dir)
        files.write_text(
            spark,
            f"{staging_dir}/{_HORIZON_METADATA_FILE}",
            json.dumps(asdict(horizon)),
        )
    return read_table(spark, output_dir, AGENT_FEATURES)


def observation_window(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    horizon: HorizonSettings = HorizonSettings(),
) -> DataFrame:
    """Build each step's flat observation from its episode's latest vectors (30 by default)."""
    return stack_observations(read_features(spark, data_dir, horizon), horizon.window)
