import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelmill.operators.graph import connected_components, nearest_source
from panelmill.sql import VALID_AMOUNTS
from panelmill.territory.splits import (
    current_border_backcast,
    restate_on_current_borders,
)
from tests.helpers import assert_matches_sql, assert_rows_equal, settings, table
from tests.odd_tables import SCHEMAS


def graph(chain_length):
    """Build a graph with a shuffled chain, a star, random edges, isolated nodes and a path via an unlisted node."""
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1000 + chain_length), chain_length)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 0) for leaf in range(1, 80)],
        (7, 7),
        (0, 3),
        (500, 999),
        (999, 501),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(110)]
    return [*range(200), 500, 501, *chain], edges, chain


def compute_hop_distances(source, nodes, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src in nodes and dst in nodes:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_nodes_df(spark, nodes):
    return table(spark, "node bigint", [(node,) for node in nodes])


@pytest.fixture
def block_size(request, spark, monkeypatch):
    monkeypatch.setattr("panelmill.operators.graph.LINKS_PER_BLOCK", request.param)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        yield


@pytest.mark.parametrize("block_size", [50], indirect=True)
def test_connected_components_handles_long_paths(spark, as_if_large, block_size):
    nodes, edges, _ = graph(chain_length=600)
    components = defaultdict(set)
    for node, component in connected_components(
        make_nodes_df(spark, nodes),
        table(spark, "node bigint, neighbour bigint", edges),
    ).collect():
        components[component].add(node)
    assert sum(map(len, components.values())) == len(nodes)
    for component, members in components.items():
        assert members == compute_hop_distances(component, set(nodes), edges).keys()


def test_assigns_nearest_source_with_ties_broken_by_lowest_id(spark, as_if_large):
    nodes, edges, chain = graph(chain_length=30)
    sources = [chain[0], chain[8], 5, 4, 100, 150, 500]
    distances_by_source = {
        source: compute_hop_distances(source, set(nodes), edges) for source in sources
    }
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], source)
                    for source, hops in distances_by_source.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in nodes
    ]
    edges_df = table(spark, "node bigint, neighbour bigint", edges)
    assert_rows_equal(
        nearest_source(
            make_nodes_df(spark, nodes), edges_df, make_nodes_df(spark, [*sources, 999])
        ),
        expected,
    )


def restate(spark, output, splits, counts):
    return restate_on_current_borders(
        table(
            spark, "municipio_id bigint, ano string, vab_agropecuaria string", output
        ),
        table(spark, "municipio_id bigint", [(id_,) for id_ in range(1, 10)]),
        table(spark, SCHEMAS["territory_splits"], splits),
        table(
            spark,
            SCHEMAS["population_counts"],
            [(*count, date(2023, 1, 1)) for count in counts],
        ),
    )


def test_output_is_allocated_by_population_across_chained_splits(spark):
    output = [(1, "2010", "120"), (1, "2012", "30"), (2, "2012", "8"), (3, "2015", "1")]
    splits = [(2, 1, 2012), (2, 1, 2012), (3, 2, 2015), (4, 1, 2018)]
    population_counts = [
        (1, 2010, 99),
        (1, 2013, 30),
        (2, 2012, 10),
        (2, 2016, 5),
        (3, 2016, 5),
        (1, 2020, 20),
        (4, 2020, 10),
    ]
    expected_2010 = [
        (1, 2010, 120.0, 60.0),
        (2, 2010, None, 15.0),
        (3, 2010, None, 15.0),
        (4, 2010, None, 30.0),
    ]
    expected_2012 = [
        (1, 2012, 30.0, 20.0),
        (2, 2012, 8.0, 4.0),
        (3, 2012, None, 4.0),
        (4, 2012, None, 10.0),
    ]
    assert_rows_equal(
        restate(spark, output, splits, population_counts),
        [*expected_2010, *expected_2012, (3, 2015, 1.0, 1.0)],
    )


def test_unknown_ids_are_excluded_from_allocation(spark):
    output = [(1, "2010", "1"), (77, "2010", "2"), (None, "2010", "3")]
    restated_df = restate(
        spark, output, splits=[(77, 1, 2011), (1, 77, 2012)], counts=[]
    )
    assert_rows_equal(restated_df, [(1, 2010, 1.0, 1.0), (None, 2010, 5.0, 5.0)])


def test_child_is_allocated_output_from_both_parents(spark):
    restated_df = restate(
        spark,
        output=[(1, "2010", "40"), (2, "2010", "40"), (3, "2014", "9")],
        splits=[(3, 1, None), (3, 2, 2014)],
        counts=[(1, 2015, 300), (2, 2015, 100), (3, 2015, 200)],
    )
    assert_rows_equal(
        restated_df,
        [
            (1, 2010, 40.0, 30.0),
            (2, 2010, 40.0, 20.0),
            (3, 2010, None, 30.0),
            (3, 2014, 9.0, 9.0),
        ],
    )


def test_restatement_terminates_on_cyclic_splits_without_population_counts(spark):
    restated_df = restate(
        spark, [(1, "2010", "8")], splits=[(2, 1, 2012), (1, 2, 2014)], counts=[]
    )
    assert_rows_equal(restated_df, [(1, 2010, 8.0, 6.0), (2, 2010, None, 2.0)])


def test_restatement_preserves_yearly_totals(spark, data_dir):
    totals_df = (
        current_border_backcast(spark, data_dir)
        .groupBy("ano")
        .agg(F.sum("restated_pib").alias("pib"))
    )
    expected_sql = f"SELECT ano, sum(agropecuaria) AS pib FROM ({VALID_AMOUNTS}) GROUP BY ano HAVING pib IS NOT NULL"
    assert_matches_sql(totals_df, expected_sql, data_dir)
