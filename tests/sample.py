"""A small hand-made day of viewing: eight sessions, five slots, five versions.

Made up for the tests; each invalid session breaks exactly one rule.
"""

from airtime.sources.tables import BROADCAST_SCHEDULE, PROGRAM_METADATA, VIEWING_EVENTS
import datetime as dt

RECEIVED = dt.datetime(2025, 1, 16, 1, 0)

EVENTS = [
    ("evt_001", "user_123", "prog_001", "swe", "linear", "2025-01-15 20:00:00", "2025-01-15 20:45:00", "tv"),
    ("evt_002", "user_456", "prog_002", "fin", "catchup", "2025-01-15 21:00:00", "2025-01-15 21:30:00", "mobile"),
    ("evt_003", "user_789", "prog_001", "swe", "startover", "2025-01-15 20:10:00", "2025-01-15 21:00:00", "tablet"),
    ("evt_004", "user_123", "prog_003", "nor", "linear", "2025-01-15 22:00:00", "2025-01-15 22:15:00", "tv"),
    ("evt_005", "user_456", "prog_002", "fin", "catchup", "2025-01-15 19:00:00", None, "mobile"),
    ("evt_006", "user_789", "prog_001", "swe", "linear", "2025-01-15 21:30:00", "2025-01-15 20:30:00", "tv"),
    ("evt_007", "user_123", "prog_004", "swe", "linear", "2025-01-15 19:00:00", "2025-01-15 19:30:00", "tv"),
    ("evt_008", "user_456", "prog_002", "dnk", "catchup", "2025-01-15 20:00:00", "2025-01-15 20:45:00", "mobile"),
]
SLOTS = [
    ("sched_001", "swe", "ch_swe_1", "prog_001", "2025-01-15 20:00:00", "2025-01-15 21:00:00"),
    ("sched_002", "swe", "ch_swe_1", "prog_003", "2025-01-15 21:00:00", "2025-01-15 21:30:00"),
    ("sched_003", "swe", "ch_swe_1", "prog_001", "2025-01-15 21:15:00", "2025-01-15 22:00:00"),
    ("sched_004", "fin", "ch_fin_1", "prog_002", "2025-01-15 19:00:00", "2025-01-15 19:45:00"),
    ("sched_005", "nor", "ch_nor_1", "prog_003", "2025-01-15 22:00:00", "2025-01-15 22:30:00"),
]
VERSIONS = [
    ("prog_001", "News Hour", "News", "60", "2025", "2025-01-01", "9999-12-31"),
    ("prog_002", "Drama Series S01E01", "Drama", "45", "2024", "2024-12-01", "9999-12-31"),
    ("prog_003", "Sports Tonight", "Sports", "30", "2025", "2025-01-01", "2025-01-31"),
    ("prog_003", "Sports Tonight Extended", "Sports", "45", "2025", "2025-02-01", "9999-12-31"),
    ("prog_004", "Movie Night", "Film", "120", "2024", "2024-01-01", "9999-12-31"),
]


def frames(spark, events=EVENTS, slots=SLOTS, versions=VERSIONS):
    ev = spark.createDataFrame([(*e, RECEIVED) for e in events], VIEWING_EVENTS)
    sc = spark.createDataFrame(slots, BROADCAST_SCHEDULE)
    pv = spark.createDataFrame(versions, PROGRAM_METADATA)
    return ev, sc, pv


def write_tables(spark, folder, events=EVENTS, slots=SLOTS, versions=VERSIONS, snapshots=None):
    ev, sc, pv = frames(spark, events, slots, versions)
    ev.coalesce(1).write.mode("overwrite").parquet(f"{folder}/viewing_events.parquet")
    sc.coalesce(1).write.mode("overwrite").parquet(f"{folder}/broadcast_schedule.parquet")
    pv.coalesce(1).write.mode("overwrite").parquet(f"{folder}/program_metadata.parquet")
    if snapshots is not None:
        snapshots.coalesce(1).write.mode("overwrite").parquet(f"{folder}/program_snapshots.parquet")
