import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm import cli
from reelmood.llm.jobs import reshard_documents
from reelmood.llm.min_cost_flow import Arc, solve_min_cost_flow
from reelmood.llm.resharding import ShardedDataset, plan_transfers, reshard
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, write_documents

EDGES = [(0, 1), (0, 2), (1, 2), (2, 1), (1, 3), (2, 3)]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 5)),
        min_size=len(EDGES),
        max_size=len(EDGES),
    )
)
def test_min_cost_max_flow_matches_brute_force(edge_attrs):
    arcs = [Arc(*edge, *attrs) for edge, attrs in zip(EDGES, edge_attrs)]

    def net_inflow(flows, node):
        return sum(
            flow * ((arc.head == node) - (arc.tail == node))
            for arc, flow in zip(arcs, flows)
        )

    expected = min(
        (-net_inflow(flows, 3), sum(flow * arc.cost for arc, flow in zip(arcs, flows)))
        for flows in product(*(range(arc.capacity + 1) for arc in arcs))
        if net_inflow(flows, 1) == net_inflow(flows, 2) == 0
    )
    costs = {arc[:2]: arc.cost for arc in arcs}
    paths = solve_min_cost_flow(arcs, 0, 3)
    total_cost = sum(
        amount * costs[edge]
        for nodes, amount in paths
        for edge in zip([0, *nodes], nodes)
    )
    assert (-sum(amount for _, amount in paths), total_cost) == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50), max_size=12),
    st.lists(st.integers(1, 4), min_size=1, max_size=8),
)
def test_moves_only_data_above_target_shard_size(size_factors, capacities):
    sizes = {
        shard: factor * sum(capacities) for shard, factor in enumerate(size_factors)
    }
    target_sizes = Counter(
        {
            shard: capacity * sum(size_factors)
            for shard, capacity in enumerate(capacities)
        }
    )
    new_sizes, total_moved = Counter(), 0
    for (src, dst), amount in plan_transfers(
        sizes, capacities, {0: "a", 3: "a", 4: "b"}
    ).items():
        new_sizes[dst] += amount
        total_moved += amount * (src != dst)
    assert new_sizes == target_sizes
    assert total_moved == sum(
        max(size - target_sizes[shard], 0) for shard, size in sizes.items()
    )


def test_prefers_same_zone_transfers():
    zones = {0: "east", 1: "west", 2: "west", 3: "east"}
    assert plan_transfers({0: 25, 1: 15}, [1] * 4, zones) == {
        (0, 0): 10,
        (1, 1): 10,
        (0, 3): 10,
        (1, 2): 5,
        (0, 2): 5,
    }


@pytest.mark.parametrize("capacities", [[], [0, 0], [2, -1]])
def test_rejects_invalid_capacities(capacities):
    with pytest.raises(ValueError, match="Capacities"):
        plan_transfers({0: 5}, capacities)


def test_only_affected_files_are_rewritten(spark, tmp_path):
    (table_dir := tmp_path / "old shards").mkdir()
    for name, ids in {
        "a": range(5000),
        "b": range(5000, 7000),
        "c": range(7000, 8000),
    }.items():
        pq.write_table(
            pa.table({"doc_id": ids, "text": ["nine byte"] * len(ids)}),
            table_dir / f"{name}.parquet",
        )
    original = ShardedDataset.of_table(spark, str(table_dir))
    resharded = reshard(original, [3, 2, 2, 1], str(tmp_path / "new"))

    assert resharded.sizes() == {0: 30_000, 1: 20_000, 2: 20_000, 3: 10_000}
    assert set(original.files) & set(resharded.files) == set(original.files[1:])
    loaded = ShardedDataset.load(spark, str(tmp_path / "new"))
    shard_by_doc_id = dict(loaded.rows().select("row.doc_id", "shard").collect())
    assert (
        sum(
            shard != (doc_id >= 5000) + (doc_id >= 7000)
            for doc_id, shard in shard_by_doc_id.items()
        )
        == 2000
    )
    assert reshard(loaded, [3, 2, 2, 1], str(tmp_path / "new")).files == resharded.files
    assert reshard(loaded, [1, 1], str(tmp_path / "new")).sizes() == {
        0: 40_000,
        1: 40_000,
    }


def test_rejects_hive_partitioned_table(spark, tmp_path):
    pq.write_to_dataset(
        pa.table({"text": ["a", "b"], "lang": ["en", "de"]}), tmp_path, ["lang"]
    )
    with pytest.raises(ValueError, match="partitioned by folders"):
        ShardedDataset.of_table(spark, str(tmp_path))


def test_cli_writes_shards(spark, tmp_path):
    dir_args = [
        "--data-dir",
        write_documents(tmp_path, ["four"] * 30),
        "--output-dir",
        f"{tmp_path}/out",
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["reshard_documents", *dir_args, "--shards", "3"]
        ),
    )
    assert ShardedDataset.load(spark, f"{tmp_path}/out/shards").sizes() == {
        0: 50,
        1: 50,
        2: 50,
    }


def test_assigns_unique_contiguous_slots_per_shard(spark, tmp_path, no_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed % 40) for seed in range(300)),
        *["a repeated row"] * 150,
        "no id",
    ]
    ids = [*range(306), *[306] * 150, None]
    rows = reshard_documents(spark, write_documents(tmp_path, texts, ids)).collect()

    encoded = [(text or "").encode() for text in texts]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in zip(ids, encoded)
    )
    assert Counter(row[:4] for row in rows) == expected
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - sum(row.size for row in rows) / 8)
            <= max(map(len, encoded)) + 8
        )


@pytest.mark.parametrize(
    "texts", [[], ["short", "long " * 400_000]], ids=["empty", "two rows"]
)
def test_fewer_rows_than_shards(spark, tmp_path, texts):
    rows = reshard_documents(spark, write_documents(tmp_path, texts)).collect()
    assert sorted(row.size for row in rows) == [len(text) + 1 for text in texts]
