"""Agents of an invented fleet: what the inventory and their own reports say."""

import datetime as dt

import pytest

from hoplens.operators import fleet
from hoplens.plans import jobs

NOON = dt.datetime(2026, 5, 20, 12)
INTERFACE = ("struct<network: string, subnetwork: string, networkIP: string, ipv6Address: string, accessConfigs: array<struct<natIP: string>>, "
             "ipv6AccessConfigs: array<struct<externalIpv6: string, externalIpv6PrefixLength: int>>>")
INSTANCES = ("snapshot_time timestamp, name string, zone string, machineType string, status string, creationTimestamp string, "
             f"lastStartTimestamp string, networkInterfaces array<{INTERFACE}>")


def _vm(name, zone="isle-north2-c", created="2026-05-01T00:30:00+02:00", started="2026-05-19T23:59:59Z", interface=None):
    return (NOON, name, f"https://x/zones/{zone}", f"https://x/zones/{zone}/machineTypes/tiny", "RUNNING", created, started,
            [interface] if interface else None)


def test_snapshot_flattens_the_inventory(spark):
    wired = ("https://x/networks/sea", "https://x/subnetworks/bay", "172.20.5.4", None, [("203.0.113.77",)], [("3fff:0:0:5::", 64)])
    instances = spark.createDataFrame([_vm("vp-gull", interface=wired), _vm("vp-tern", started="soon"), _vm("vp-auk", created="never")], INSTANCES)
    subnets = spark.createDataFrame([("https://x/subnetworks/bay", "172.20.0.0/16", "3fff:0000:0:5::/64", None)],
                                    "selfLink string, ipCidrRange string, externalIpv6Prefix string, internalIpv6Prefix string")
    got = {r.agent_id: r for r in fleet.agent_snapshot(instances, subnets).collect()}
    assert set(got) == {"vp-gull", "vp-tern"}  # without a creation time there is no row
    gull, tern = got["vp-gull"], got["vp-tern"]
    assert (gull.region, gull.zone, gull.machine_type, gull.network, gull.subnetwork) == ("isle-north2", "isle-north2-c", "tiny", "sea", "bay")
    assert gull.vm_created_time == dt.datetime(2026, 4, 30, 22, 30) and gull.external_ipv4[-4:] == bytes([203, 0, 113, 77])
    assert (gull.internal_ipv4_prefix, gull.external_ipv6_prefix) == ("172.20.0.0/16", "3fff:0:0:5::/64")
    assert tern.vm_last_start_time is None and tern.external_ipv4 is None and tern.internal_ipv4_prefix is None


#: Invented reports: VM status, collection error, report text, and the version error and health to expect.
REPORTS = {
    "fit": ("RUNNING", None, {"service": "active", "restarts": "0", "image": "hub/probe:9", "digests": "hub/other@sha256:00,hub/probe@sha256:c0ffee",
                              "state": "running", "started": "2026-05-20T01:02:03.5Z"}, None, "healthy"),
    "looping": ("RUNNING", None, {"service": "activating", "restarts": "41", "image": "hub/probe:9", "state": "restarting"}, None, "unhealthy"),
    "bare": ("RUNNING", None, {"service": "inactive", "restarts": "3"}, "no container", None),
    "unreached": ("RUNNING", "no route to host", None, "no route to host", "lookup_failed"),
    "asleep": ("SUSPENDED", None, {"service": "active", "image": "hub/probe:9"}, "VM is SUSPENDED", None),
    "noisy": ("RUNNING", None, {"uptime": "12 days"}, "unexpected output", None),
}


@pytest.fixture(scope="module")
def runtime(spark):
    snapshot = spark.createDataFrame([(NOON, name, r[0]) for name, r in REPORTS.items()] + [(NOON, "mute", "RUNNING")],
                                     "snapshot_time timestamp, agent_id string, vm_status string")
    reports = spark.createDataFrame([(NOON, name, r[1], r[2] and "".join(f"{k}={v}\n" for k, v in r[2].items())) for name, r in REPORTS.items()],
                                    "snapshot_time timestamp, agent_id string, error string, output string")
    rows = fleet.agent_runtime(snapshot, reports)
    return {r.agent_id: r for r in rows.withColumn("health", fleet.health_class()).collect()}


def test_errors_and_health(runtime):
    for name, (*_, error, health) in REPORTS.items():
        assert runtime[name].version_error == error, name
        assert health is None or runtime[name].health == health, name
    assert runtime["mute"].version_error == "no report"


def test_report_values(runtime):
    fit, looping = runtime["fit"], runtime["looping"]
    assert (fit.agent_image, fit.agent_service_restarts, fit.agent_container_state) == ("hub/probe:9", 0, "running")
    assert fit.agent_container_started_time == dt.datetime(2026, 5, 20, 1, 2, 3, 500000)
    assert (looping.agent_service_restarts, looping.agent_image_digest, looping.agent_container_started_time) == (41, None, None)
    assert runtime["bare"].agent_service_restarts == 3 and runtime["asleep"].agent_image is None


@pytest.mark.parametrize("text, restarts", [("5000000000", 5000000000), ("-1", -1), ("2.5", None), ("many", None)])
def test_restarts_are_whole_numbers_of_any_size(spark, text, restarts):
    snapshot = spark.createDataFrame([(NOON, "vp-gull", "RUNNING")], "snapshot_time timestamp, agent_id string, vm_status string")
    reports = spark.createDataFrame([(NOON, "vp-gull", None, f"service=active\nrestarts={text}")],
                                    "snapshot_time timestamp, agent_id string, error string, output string")
    assert fleet.agent_runtime(snapshot, reports).first().agent_service_restarts == restarts


def test_snapshots_are_appended_to_the_table(spark, tmp_dir):
    subnets = spark.createDataFrame([], "selfLink string, ipCidrRange string, externalIpv6Prefix string, internalIpv6Prefix string")
    later = NOON + dt.timedelta(hours=4)

    def load(at, names):
        instances = spark.createDataFrame([(at, *_vm(name)[1:]) for name in names], INSTANCES)
        reports = spark.createDataFrame([(at, names[0], None, "service=active\nimage=hub/probe:9\nstate=running")],
                                        "snapshot_time timestamp, agent_id string, error string, output string")
        return jobs.upload_agents(instances, subnets, reports, f"{tmp_dir}/agents", f"{tmp_dir}/history")

    first, second = load(NOON, ["vp-gull", "vp-tern"]), load(later, ["vp-gull", "vp-tern", "vp-auk"])
    assert {r.snapshot_time for r in second.collect()} == {later} and first.count()
    table = spark.read.parquet(f"{tmp_dir}/agents")
    assert {(r.snapshot_time, r.agent_id, r.agent_image) for r in table.collect()} == {
        (NOON, "vp-gull", "hub/probe:9"), (NOON, "vp-tern", None), (later, "vp-gull", "hub/probe:9"), (later, "vp-tern", None), (later, "vp-auk", None)}
    load(later, ["vp-gull"])  # a snapshot that is loaded again is added, not replaced
    assert spark.read.parquet(f"{tmp_dir}/agents").count() == 6
    assert [r.status for r in spark.read.parquet(f"{tmp_dir}/history").collect()] == ["success"] * 3
