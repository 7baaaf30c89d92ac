"""Check connected components and tiled correlation against brute-force results."""

import random

import pytest

from quotelytics.operators import correlation, market
from quotelytics.operators.components import connected_components
from quotelytics.sources.datasets import read_quotes
from tests.builders import (
    DAY_S,
    make_history_df,
    with_sequence_numbers,
    series,
    values,
    write_tables,
)
from tests.comparison import assert_matches_sql


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, leaf) for leaf in range(200, 400)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    actual_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert values(actual_df, "node", "root") == expected


def quotes_with_returns(code, returns):
    """Build an opening and a closing quote for each day with a non-null return."""
    daily_returns = [
        (day, change) for day, change in enumerate(returns) if change is not None
    ]
    return [
        q
        for day, change in daily_returns
        for q in series([100.0, 100 + change], code, day * DAY_S)
    ]


@pytest.fixture(scope="module")
def sectors_dir(tmp_path_factory):
    """Write quotes for three sectors, with missing days, identical series and near-constant returns."""
    rng = random.Random(5)
    sectors = [[rng.gauss(0, 2) for _ in range(11)] for _ in range(3)]
    returns = {
        f"SH{n}": [
            None if rng.random() < 0.1 else x + rng.gauss(0, 0.6)
            for x in sectors[n % 3]
        ]
        for n in range(40)
    }
    returns |= {f"SZ{n}": sectors[0] for n in range(8)}
    returns["halted"] = [0.0] * 11
    returns["steady but for one day"] = [0.3] * 10 + [5.0]
    returns["nearly steady"] = [10 + x / 1e5 for x in sectors[1]]
    returns["ended early"] = [*sectors[2][:10], None]
    returns["new"] = [None] * 8 + [1.0, 2.0, 3.0]
    quotes = [
        q
        for code, changes in returns.items()
        for q in quotes_with_returns(code, changes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sectors"), quotes=with_sequence_numbers(quotes)
    )


@pytest.mark.parametrize("block_size", [3, 20])
def test_tiled_correlation_matches_all_pairs_comparison(spark, sectors_dir, block_size):
    quotes_df = read_quotes(spark, sectors_dir)
    peers_df = correlation.find_top_peers(quotes_df, block_size=block_size)
    groups_df = correlation.comovement_groups(quotes_df, block_size=block_size)
    assert_matches_sql(peers_df, "return_correlation_peers", sectors_dir)
    assert_matches_sql(groups_df, "comovement_groups", sectors_dir)
    assert max(row.group_size for row in groups_df.collect()) > 10


def test_beta_is_omitted_for_zero_variance_benchmark(spark):
    volatile_quotes = quotes_with_returns("SH1", [0.1, -7.3, 2.9, 11.7, 0.7])
    constant_return_quotes = quotes_with_returns("SH2", [0.3] * 5)
    betas_df = market.compute_betas(
        make_history_df(spark, volatile_quotes + constant_return_quotes)
    )
    assert values(betas_df, "code", "beta", "alpha", "r_squared") == [
        ("SH2", 0.0, 0.3, None)
    ]
