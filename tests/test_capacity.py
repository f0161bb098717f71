"""Use of clusters and databases, on built points."""

from spanforge.operators import capacity

from .rows import tables_of, ts

CPU, MEMORY = "k8s.pod.cpu.limit_utilization", "k8s.pod.memory.limit_utilization"


def pod(name, metric, value, second=0, workload="shop", node="n1", space="prod"):
    labels = {"k8s.pod.name": name, "k8s.namespace.name": space, "k8s.deployment.name": workload, "k8s.node.name": node}
    return {"MetricName": metric, "MetricType": "gauge", "Value": value, "TimeUnix": ts(second), "ResourceAttributes": labels}


POINTS = [
    pod("a", CPU, 0.2), pod("a", CPU, 0.2), pod("a", CPU, 0.4, 60), pod("a", MEMORY, 0.5), pod("b", CPU, 0.95, 600), pod("b", CPU, float("nan"), 601),
    pod("a", CPU, 0.1, 600, space="test", node="n2"), pod("c", CPU, 0.7, workload="", node="n2"),
]


def test_resources_are_as_busy_as_their_pods(spark, data_root):
    data = tables_of(spark, data_root, points=POINTS)
    got = {(r["Kind"], r["Namespace"], r["Name"]): r for r in capacity.resource_usage(spark, data).collect()}
    assert {k: (r["Pods"], r["MaxCpu"], r["MaxMemory"], r["BusiestPod"], r["Band"]) for k, r in got.items()} == {
        ("workload", "prod", "shop"): (2, 0.95, 0.5, "prod/b", "saturated"),
        ("workload", "test", "shop"): (1, 0.1, None, "test/a", "normal"),
        ("node", "", "n1"): (2, 0.95, 0.5, "prod/b", "saturated"),
        ("node", "", "n2"): (2, 0.7, None, "prod/c", "elevated"),
    }
    assert abs(got["node", "", "n1"]["AvgCpu"] - (0.2 + 0.4 + 0.95) / 3) < 1e-9
    bands = {(r["Kind"], r["Band"]): r["Resources"] for r in capacity.saturation_summary(spark, data).collect()}
    assert bands == {("pod", "stale"): 2, ("pod", "saturated"): 1, ("pod", "normal"): 1, ("workload", "saturated"): 1, ("workload", "normal"): 1, ("node", "saturated"): 1, ("node", "elevated"): 1}
    chart = {r["Bucket"]: (r["Pods"], r["MaxCpu"]) for r in capacity.resource_usage_timeseries(spark, data, ("node",)).where("Name = 'n1'").collect()}
    assert chart == {ts(0): (1, 0.4), ts(600): (1, 0.95)}


def test_connections_of_all_clients_add_up(spark, data_root):
    def open_(service, branch, value, second, db="orders"):
        return {"MetricName": "db.connections.open", "MetricType": "gauge", "ServiceName": service, "Value": value, "TimeUnix": ts(second), "ResourceAttributes": {"db.name": db, "db.branch": branch}}

    points = [open_("api", "main", 9.0, 0), open_("api", "main", 5.0, 20), open_("web", "main", 4.0, 30), open_("web", "test", 1.0, 40), open_("api", "main", 10.0, 310), open_("api", "main", 10.0, 620), open_("api", "main", 99.0, 0, db="")]
    got = [tuple(r) for r in capacity.connection_peaks(spark, tables_of(spark, data_root, points=points)).collect()]
    assert got == [("org_a", "orders", 10.0, ts(0), 10.0, 2)]
