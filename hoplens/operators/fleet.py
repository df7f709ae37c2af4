"""Agent fleet: inventory snapshots, runtime reports, health and image rollouts.

Inventory records are flattened (first interface and first access configs
only) and joined to their subnet; runtime reports are ``key=value`` lines
read with higher-order functions, never row-by-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import canonical_cidr, cidr_from_parts, is_reply, parse_ip
from hoplens.functions.times import parse_rfc3339
from hoplens.operators.sequences import hour_bucket, with_previous

EXCLUDED_VMS = ("vp-controller", "vp-bastion-1")  # fleet VMs that are not probing agents
RUNNING = "RUNNING"


def _last_segment(c) -> F.Column:
    return F.substring_index(c, "/", -1)


def _region(zone) -> F.Column:
    return F.when(F.instr(zone, "-") > 0, F.regexp_extract(zone, r"^(.*)-[^-]*$", 1)).otherwise(zone)


def flatten_instances(instances: DataFrame, exclude=EXCLUDED_VMS) -> DataFrame:
    """Inventory records of agents with parsed fields; ``created_ok`` is False for a bad
    creation time (such rows are reported, not loaded)."""
    inst = instances.filter(~F.col("name").isin(*exclude))
    nic = F.try_element_at(F.col("networkInterfaces"), F.lit(1))
    zone = _last_segment(F.col("zone"))
    return inst.select(
        "snapshot_time", F.col("name").alias("agent_id"), _region(zone).alias("region"), zone.alias("zone"),
        _last_segment(nic["network"]).alias("network"), _last_segment(nic["subnetwork"]).alias("subnetwork"),
        _last_segment(F.col("machineType")).alias("machine_type"), F.col("status").alias("vm_status"),
        parse_rfc3339("creationTimestamp").alias("vm_created_time"),
        parse_rfc3339("lastStartTimestamp").alias("vm_last_start_time"),
        nic["subnetwork"].alias("_subnet_link"), nic["networkIP"].alias("_ipv4"), nic["ipv6Address"].alias("_ipv6"),
        F.try_element_at(nic["accessConfigs"], F.lit(1))["natIP"].alias("_nat"),
        F.try_element_at(nic["ipv6AccessConfigs"], F.lit(1)).alias("_v6ac"))


def agent_snapshot(instances: DataFrame, subnets: DataFrame, exclude=EXCLUDED_VMS) -> DataFrame:
    """One agent row per inventory record with a valid creation time."""
    flat = flatten_instances(instances, exclude).filter(F.col("vm_created_time").isNotNull())
    subs = subnets.select(
        F.col("selfLink").alias("_subnet_link"),
        canonical_cidr("ipCidrRange").alias("internal_ipv4_prefix"),
        canonical_cidr(F.coalesce("externalIpv6Prefix", "internalIpv6Prefix")).alias("subnet_ipv6_prefix"))
    joined = flat.join(subs, "_subnet_link", "left")
    v6 = F.col("_v6ac")
    return joined.select(
        "snapshot_time", "agent_id", "region", "zone", "network", "subnetwork", "machine_type", "vm_status",
        "vm_created_time", "vm_last_start_time",
        parse_ip("_ipv4").alias("internal_ipv4"), parse_ip("_nat").alias("external_ipv4"),
        parse_ip("_ipv6").alias("internal_ipv6"), parse_ip(v6["externalIpv6"]).alias("external_ipv6"),
        "internal_ipv4_prefix",
        cidr_from_parts(v6["externalIpv6"], v6["externalIpv6PrefixLength"]).alias("external_ipv6_prefix"),
        "subnet_ipv6_prefix")


def rejected_instances(instances: DataFrame, exclude=EXCLUDED_VMS) -> DataFrame:
    """Inventory records left out for an unparsable creation time."""
    return (flatten_instances(instances, exclude).filter(F.col("vm_created_time").isNull())
            .select("snapshot_time", "agent_id"))


def _strip(c) -> F.Column:
    """Trim all leading and trailing white space (tabs and carriage returns too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _report_value(entries, key: str) -> F.Column:
    # The last line with this key wins; empty values are NULL.
    last = F.try_element_at(F.filter(entries, lambda e: e["k"] == key), F.lit(-1))
    return F.nullif(last["v"], F.lit(""))


def _has_key(entries, key: str) -> F.Column:
    return F.exists(entries, lambda e: e["k"] == key)


def agent_runtime(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Runtime columns from each agent's report, or the reason they could not be read.

    Report lines are trimmed and cut at the first '='; the key is the text
    before it as is, the value is trimmed, and a later line with the same key
    wins. Restarts that are not a whole number are NULL.
    """
    reps = reports.select(
        "snapshot_time", "agent_id", F.col("error").alias("_error"), F.col("output").alias("_output"),
        F.lit(True).alias("_reported"))
    d = snapshot.select("snapshot_time", "agent_id", "vm_status").join(reps, ["snapshot_time", "agent_id"], "left")
    lines = F.transform(F.split(F.coalesce("_output", F.lit("")), "\n"), lambda s: _strip(s))
    pairs = F.filter(lines, lambda s: F.instr(s, "=") > 0)
    entries = F.transform(pairs, lambda s: F.struct(
        F.substring_index(s, "=", 1).alias("k"),
        _strip(s.substr(F.instr(s, "=") + 1, F.lit(1 << 30))).alias("v")))
    d = d.withColumn("_e", entries)
    failed = (F.when(F.col("vm_status") != RUNNING, F.concat(F.lit("VM is "), F.col("vm_status")))
              .when(F.col("_error").isNotNull(), F.col("_error"))
              .when(F.col("_reported").isNull(), F.lit("no report"))
              .when(~_has_key(F.col("_e"), "service"), F.lit("unexpected output")))
    ok = failed.isNull()

    def val(key):
        return F.when(ok, _report_value(F.col("_e"), key))

    started = parse_rfc3339(val("started"))
    digest_item = F.try_element_at(F.filter(F.split(F.coalesce(val("digests"), F.lit("")), ","),
                                            lambda s: F.instr(s, "@") > 0), F.lit(1))
    digest = F.nullif(F.expr("substr(_digest_item, instr(_digest_item, '@') + 1)"), F.lit(""))
    d = d.withColumn("_digest_item", digest_item)
    image = val("image")
    return d.select(
        "snapshot_time", "agent_id", image.alias("agent_image"),
        F.when(ok & image.isNotNull(), digest).alias("agent_image_digest"),
        val("state").alias("agent_container_state"),
        val("status").alias("agent_container_status"),
        F.when(F.year(started) > 1, started).alias("agent_container_started_time"),
        val("service").alias("agent_service_state"),
        F.when(val("restarts").rlike(r"^[+-]?[0-9]+$"), val("restarts").try_cast("long")).alias("agent_service_restarts"),
        F.coalesce(failed, F.when(image.isNull(), F.lit("no container"))).alias("version_error"))


def health_class() -> F.Column:
    """healthy, unhealthy or lookup_failed for a runtime row."""
    lookup_failed = F.col("version_error").isNotNull() & F.col("agent_service_state").isNull()
    healthy = ((F.col("agent_service_state") == "active") & (F.col("agent_container_state") == "running"))
    return (F.when(lookup_failed, "lookup_failed").when(F.coalesce(healthy, F.lit(False)), "healthy")
            .otherwise("unhealthy"))


def fleet_health(runtime: DataFrame) -> DataFrame:
    h = health_class()
    return runtime.groupBy("snapshot_time", "agent_image").agg(
        F.count(F.lit(1)).alias("agents"), F.count_if(h == "healthy").alias("healthy"),
        F.count_if(h == "unhealthy").alias("unhealthy"), F.count_if(h == "lookup_failed").alias("lookup_failed"))


def health_counts(runtime: DataFrame) -> DataFrame:
    return (runtime.withColumn("health", health_class())
            .groupBy("snapshot_time", "health").agg(F.count(F.lit(1)).alias("agents")))


def image_rollout(runtime: DataFrame) -> DataFrame:
    """Per agent, the snapshots where its image digest changed (and its first digest)."""
    d = runtime.filter(F.col("agent_image_digest").isNotNull())
    bucket = F.floor(F.unix_seconds("snapshot_time") / 86400).cast("long")
    prev = with_previous(d, ["agent_id"], [F.col("snapshot_time")], ["agent_image_digest"], bucket)
    changed = ~F.col("has_prev") | (F.col("prev_agent_image_digest") != F.col("agent_image_digest"))
    return prev.filter(changed).select(
        "snapshot_time", "agent_id", "agent_image",
        F.when(F.col("has_prev"), F.col("prev_agent_image_digest")).alias("previous_digest"),
        F.col("agent_image_digest").alias("digest"))


def capture_check(runtime: DataFrame, fies: DataFrame, pds: DataFrame) -> DataFrame:
    """Each runtime row's health and image digest against what its agent captured until its next snapshot.

    Captures before an agent's first snapshot count nowhere; its last snapshot has no end.
    """
    # Captures are summed up per agent and second before they meet the snapshots.
    seconds = (fies.join(pds.select("pd_id", "agent_id"), "pd_id").groupBy("agent_id", "capture_time")
               .agg(F.count(F.lit(1)).alias("captures"), F.count_if(is_reply("near_reply_addr")).alias("near_replies"),
                    F.count_if(is_reply("far_reply_addr")).alias("far_replies"))
               .withColumn("hour", hour_bucket("capture_time")))
    last = seconds.groupBy("agent_id").agg(F.max("hour").alias("last_hour"))
    following = F.lead("snapshot_time").over(Window.partitionBy("agent_id").orderBy("snapshot_time"))  # a few snapshots a day
    spans = runtime.select("agent_id", "snapshot_time").distinct().withColumn("until", following).join(last, "agent_id")
    start, end = hour_bucket("snapshot_time"), F.coalesce(F.least(hour_bucket("until"), "last_hour"), "last_hour")
    # A span is looked up by the hours that it covers, so captures only meet the snapshots around them.
    hours = spans.filter(start <= end).select("agent_id", "snapshot_time", "until", F.explode(F.sequence(start, end)).alias("hour"))
    held = (F.col("snapshot_time") <= F.col("capture_time")) & (F.col("until").isNull() | (F.col("capture_time") < F.col("until")))
    counts = ["captures", "near_replies", "far_replies"]
    delivered = (seconds.join(hours, ["agent_id", "hour"]).filter(held).groupBy("snapshot_time", "agent_id")
                 .agg(*[F.sum(c).alias(c) for c in counts]))
    return (runtime.select("snapshot_time", "agent_id", health_class().alias("health"), "agent_image_digest")
            .join(delivered, ["snapshot_time", "agent_id"], "left").fillna(0, counts))


def latest_snapshot(snapshot: DataFrame) -> DataFrame:
    """Each agent's rows at its latest snapshot time."""
    latest = snapshot.groupBy("agent_id").agg(F.max("snapshot_time").alias("snapshot_time"))
    return snapshot.join(latest, ["agent_id", "snapshot_time"], "inner")
