"""Find blocking sessions in each snapshot independently. Lock modes are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from kerbflow.jobs.locks.sessions import lock_entries
from kerbflow.operators.graph import transitive_closure
from kerbflow.operators.joins import expand, lookup, pair_join, with_match_flag
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table

# Fields that identify the locked resource. Inapplicable fields are null, and matching is null-safe.
RESOURCE_FIELDS = (
    "locktype",
    "database_oid",
    "relation_name",
    "page_no",
    "tuple_no",
    "virtualxid",
    "transactionid",
    "classid",
    "objid",
    "objsubid",
)

_RESOURCE_KEY = ("snapshot_id", "resource")


def blocking_pairs(
    spark: SparkSession, data_dir: Folders, *, granted_only: bool = False
) -> DataFrame:
    """Pair each waiting lock request with the other sessions' requests for the same resource.

    Other waiting requests are included unless ``granted_only`` is set.
    """
    requests = _get_lock_requests(read_table(spark, data_dir, "session_snapshot"))

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "snapshot_id",
            "resource",
            f"pid AS {prefix}_pid",
            f"usename AS {prefix}_user",
            f"query_text AS {prefix}_statement",
            f"application_name AS {prefix}_application",
            f"entry.is_granted AS {prefix}_granted",
        )

    blocked = select_with_prefix(requests.filter("NOT entry.is_granted"), "blocked")
    blocking = select_with_prefix(
        requests.filter("entry.is_granted") if granted_only else requests, "blocking"
    )
    return (
        pair_join(blocking, blocked, _RESOURCE_KEY)
        .filter("blocked_pid <> blocking_pid")
        .select(
            "snapshot_id",
            "blocked_pid",
            "blocked_user",
            "blocking_pid",
            "blocking_user",
            "blocked_statement",
            "blocking_statement",
            "blocked_application",
            "blocking_application",
            "blocking_granted",
        )
    )


def blocking_chains(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Trace each blocking chain to its head blocker and detect deadlocks.

    Sessions that hold and wait for the same contended resources are equivalent and are grouped
    into a ``party``. Groups that wait for the same resources have the same blockers and share a
    ``queue``. The wait-for graph is built over these groups, so a thousand waiters blocked by a
    thousand holders collapse into a single edge.
    """
    session_locks = snapshot(
        _get_contended_locks(read_table(spark, data_dir, "session_snapshot"))
    )
    session_groups = snapshot(_group_equivalent_sessions(session_locks))
    edges = snapshot(_build_wait_for_graph(session_groups))
    queue_closure = transitive_closure(
        edges.selectExpr("origin AS src", "queue AS dst")
    )
    indirect_edges = expand(
        queue_closure.selectExpr("src AS origin", "dst"),
        edges.withColumnRenamed("origin", "dst"),
        "dst",
    )
    reachable = edges.unionByName(indirect_edges.drop("dst"))

    head_blocker_pid = when(col("queue").isNull(), col("party.first_pid"))
    queue_stats = (
        reachable.distinct()
        .groupBy("origin")
        .agg(
            F.sum("party.size").alias("sessions"),
            F.min(head_blocker_pid).alias("head_pid"),
        )
        .withColumnRenamed("origin", "queue")
    )
    deadlocked_groups = reachable.filter("origin = queue").select("party").distinct()
    flagged_groups = with_match_flag(
        session_groups, deadlocked_groups, "party", "deadlocked"
    )
    group_stats = lookup(flagged_groups, queue_stats, "queue", like=session_groups)
    blocker_count = expr("sessions - int(deadlocked)").alias("blocker_count")
    return lookup(session_locks, group_stats, ["snapshot_id", "locks"]).select(
        "snapshot_id", "pid", blocker_count, "head_pid", "deadlocked"
    )


def _get_lock_requests(sessions: DataFrame) -> DataFrame:
    resource = struct(*(col("entry")[name].alias(name) for name in RESOURCE_FIELDS))
    entries = lock_entries(sessions).filter("entry.locktype IS NOT NULL")
    return entries.withColumn("resource", resource)


def _get_contended_locks(sessions: DataFrame) -> DataFrame:
    """Return each session's ``locks``, filtered to resources that are both held and waited for."""
    requests = (
        _get_lock_requests(sessions)
        .select(*_RESOURCE_KEY, "pid", "entry.is_granted")
        .dropna()
    )
    contended_resources = (
        requests.groupBy(*_RESOURCE_KEY)
        .agg((bool_or("is_granted") & ~bool_and("is_granted")).alias("contested"))
        .filter("contested")
    )
    return (
        lookup(requests, contended_resources, _RESOURCE_KEY, "left_semi")
        .groupBy("snapshot_id", "pid")
        .agg(sort_array(collect_set(struct("resource", "is_granted"))).alias("locks"))
    )


def _group_equivalent_sessions(session_locks: DataFrame) -> DataFrame:
    """Group sessions with identical ``locks`` into a ``party`` and assign each group a ``queue``.

    A queue is identified by its minimum ``party``. A single-session group that waits for a resource
    it also holds blocks other waiters but not itself, so it gets its own queue.
    """
    group_id = struct(
        "snapshot_id", F.min("pid").alias("first_pid"), count("*").alias("size")
    )
    awaited_resources = F.filter("locks", lambda lock: ~lock["is_granted"])["resource"]
    held_resources = F.filter("locks", lambda lock: lock["is_granted"])["resource"]
    needs_own_queue = arrays_overlap(awaited_resources, held_resources) & (
        col("party.size") == 1
    )
    session_groups = (
        session_locks.groupBy("snapshot_id", "locks")
        .agg(group_id.alias("party"))
        .withColumn(
            "wants",
            struct(
                "snapshot_id", awaited_resources, when(needs_own_queue, col("party"))
            ),
        )
    )
    queues = session_groups.groupBy("wants").agg(F.min("party").alias("queue"))
    return lookup(session_groups, queues, "wants").drop("wants")


def _build_wait_for_graph(session_groups: DataFrame) -> DataFrame:
    """Return an edge from each ``origin`` queue to every ``party`` that blocks it.

    ``queue`` is the blocking group's own queue, or null if that group is not blocked.
    """
    locks = session_groups.select("snapshot_id", "party", "queue", inline("locks"))
    waiting_requests = locks.filter("NOT is_granted AND party = queue")
    edges = snapshot(
        expand(
            locks.filter("is_granted"),
            waiting_requests.selectExpr(*_RESOURCE_KEY, "queue AS origin"),
            _RESOURCE_KEY,
        )
        .filter("origin <> party OR party.size > 1")
        .select("origin", "party", "queue")
    )
    blocked_queues = edges.selectExpr("origin AS queue").distinct()
    return with_match_flag(edges, blocked_queues, "queue", "blocked").selectExpr(
        "origin", "party", "if(blocked, queue, NULL) AS queue"
    )
