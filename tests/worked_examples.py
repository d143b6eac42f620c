"""Small synthetic job inputs, with expected results calculated by hand from each job's intended behaviour."""

from datetime import date, datetime
from math import exp, log

from panelmill.accounts import RAW_HEADERS
from panelmill.models import regressions
from panelmill.plans import deliveries, marts
from panelmill.quality import columns, coverage, ids, layers, names, rows
from panelmill.reports import distribution, rankings, regions, sectors, series
from panelmill.revisions import versions
from panelmill.territory import borders, splits

JANUARY, MARCH, SEPTEMBER = (datetime(2024, month, 1) for month in (1, 3, 9))
SECTORS = "vab_agropecuaria vab_industria vab_servicos vab_administracao"
AMOUNTS = f"{SECTORS} impostos pib_total"
BY_ID = "municipio_id ano vab_agropecuaria"
BY_NAME = "nome_do_municipio ano vab_agropecuaria"
REFERENCE_TABLES = {
    "municipalities": [
        (1, "Una", "AA", 10),
        (2, "Óleo", "AA", 11),
        (3, "Três", "BB", 20),
        (4, "Quatro", "BB", 20),
    ],
    "federal_states": [("AA", "Alta", "Norte"), ("BB", "Baixa", "Norte")],
}


def panel(**values_by_name: list[float | None]) -> dict:
    """Build a silver panel from each municipality's yearly values, starting in 2010. None omits that year's row."""
    records = [
        (name, year, value)
        for name in values_by_name
        for year, value in enumerate(values_by_name[name], start=2010)
    ]
    return {"silver_panel": [row for row in records if row[2] is not None]}


def make_accounts_tables(column_names: str, *records: tuple) -> dict:
    """Return the reference tables and bronze rows with only the given columns populated. Row IDs start at 0."""
    bronze_rows = []
    for row_id, record in enumerate(records):
        fields = {
            name: value
            for name, value in zip(column_names.split(), record, strict=True)
            if value is not None
        }
        raw_fields = {
            name: value if name == "municipio_id" else str(value)
            for name, value in fields.items()
        }
        bronze_rows.append(
            (
                row_id,
                *map(raw_fields.get, RAW_HEADERS),
                fields.get("loaded_at", JANUARY),
            )
        )
    return REFERENCE_TABLES | {"bronze_accounts": bronze_rows}


def make_yearly_rows(
    municipio_id: int, first_year: int, *amounts: float | None
) -> list[tuple]:
    return [
        (municipio_id, year, amount)
        for year, amount in enumerate(amounts, first_year)
        if amount is not None
    ]


def make_revisions_table(*changes: tuple) -> dict:
    """Build 2010 revisions from (name, value, published_at, received_at). IDs start at 1; a None value is a delete."""
    revisions = [
        (
            revision_id,
            name,
            2010,
            "delete" if value is None else "upsert",
            value,
            published_at,
            received_at,
            None,
        )
        for revision_id, (name, value, published_at, received_at) in enumerate(
            changes, start=1
        )
    ]
    return {"panel_revisions": revisions}


def make_csv_lines_table(*file_contents: str) -> dict:
    numbered_lines = [
        (file_id, *line)
        for file_id, text in enumerate(file_contents)
        for line in enumerate(text.split("\n"))
    ]
    return {"csv_lines": numbered_lines}


_PANEL_WITH_REVISIONS = panel(A=[10], B=[30], C=[5], D=[1]) | make_revisions_table(
    ("A", 12, JANUARY, JANUARY),
    ("A", 15, MARCH, SEPTEMBER),
    ("B", 27, MARCH, MARCH),
    ("C", None, MARCH, MARCH),
)
_FOUR_NODE_CHAIN = {"borders": [(1, 2), (2, 1), (2, 3), (4, 3), (4, 4), (4, 99)]}
_TEN_CONSTANT_SERIES = {f"S{i}": [20 - i] * 4 for i in range(10)}
_THEIL_TOTAL = 2 / 8 * log(4 / 8) + 4 / 8 * log(16 / 8)
_THEIL_BETWEEN = 2 / 8 * log(8 / 16) + 6 / 8 * log(24 / 16)

SERIES_EXAMPLES = {
    series.panel_gap_fill: (
        panel(A=[0, None, None, 9], B=[None, 1]),
        [
            ("A", 2010, 0.0, False, 0),
            ("A", 2011, 3.0, True, 2),
            ("A", 2013, 9.0, False, 0),
            ("B", 2011, 1.0, False, 0),
        ],
    ),
    series.compound_growth: (
        panel(A=[100, None, 121], B=[0, 5], C=[4, 9, 0], D=[1]),
        [
            ("A", 2, 2010, 2012, 100.0, 121.0, 10.0),
            ("B", 2, 2010, 2011, 0.0, 5.0, None),
            ("C", 3, 2010, 2012, 4.0, 0.0, -100.0),
        ],
    ),
    series.real_growth: (
        panel(A=[100, 7, 242])
        | {"price_levels": [(2010, 100.0), (2011, 0.0), (2012, 200.0)]},
        [("A", 2010, 100.0, None, None), ("A", 2012, 121.0, 2010, 10.0)],
    ),
    series.moving_average: (
        panel(A=[0, 8, None, 2]),
        [
            ("A", 2010, 0.0, 1, 0.0, 0.0, None),
            ("A", 2011, 8.0, 2, 4.0, 8.0, 1.0),
            ("A", 2013, 2.0, 2, 5.0, 8.0, 0.25),
        ],
    ),
    series.decline_spells: (
        panel(A=[10, 8, 5, 5, 4, None, 10], B=[9, 8, None, 7, 6], C=[4, 3, 2, 1]),
        [
            ("A", 2011, 2012, 10.0, 5.0, 50.0, 2016),
            ("C", 2011, 2013, 4.0, 1.0, 75.0, None),
        ],
    ),
    series.isolated_spikes: (
        panel(
            Up=[4, 90, 9],
            Down=[16, 1, 25],
            Step=[1, 50, 50],
            Gap=[1, 50, None, 1],
            Mild=[1, 4, 1],
        ),
        [("Up", 2011, 90.0, 4.0, 9.0, 6.0), ("Down", 2011, 1.0, 16.0, 25.0, 20.0)],
    ),
    series.like_for_like_growth: (
        panel(Stays=[80, 100], Leaves=[20], Enters=[None, 5]),
        [(2011, 1, 1, 1, 25.0, 20.0, 5.0, -20.0)],
    ),
    regressions.municipality_trends: (
        panel(A=[1, 2, 0, 8], B=[1, 2]),
        [("A", 3, 2013, 2.0, 16.0)],
    ),
    regressions.convergence_regression: (
        panel(
            **{
                f"N{start}": [exp(start), *[None] * 4, exp(1 + start / 2)]
                for start in range(3)
            }
        ),
        [(2010, 3, 0.2, -0.1, 1.0)],
    ),
}

RANKING_EXAMPLES = {
    rankings.cumulative_share: (
        panel(B=[1], A=[1], C=[2]),
        [
            ("C", 2010, 2.0, 1, 0.5, 0.5),
            ("A", 2010, 1.0, 2, 0.25, 0.75),
            ("B", 2010, 1.0, 3, 0.25, 1.0),
        ],
    ),
    rankings.rank_movers: (
        panel(A=[3, 3], B=[2, 2], C=[1, 4], D=[0, 0]),
        [
            (2011, "up", 1, "C", 1, 3, 2),
            (2011, "down", 1, "A", 2, 1, -1),
            (2011, "down", 2, "B", 3, 2, -1),
        ],
    ),
    rankings.top_ten_tenure: (
        panel(Guest=[99, 0, 99, 99], **_TEN_CONSTANT_SERIES),
        [("Guest", 3, 2010, 2013, 1, 2, 2), ("S9", 1, 2011, 2011, 10, 1, 1)]
        + [(f"S{i}", 4, 2010, 2013, i + 1, 4, 1) for i in range(9)],
    ),
    rankings.growth_contributors: (
        panel(A=[30, 40], B=[20], C=[None, 10]),
        [
            (2011, 1, "B", -20.0, -40.0, 0.0),
            (2011, 2, "A", 10.0, 20.0, 0.0),
            (2011, 3, "C", 10.0, 20.0, 0.0),
        ],
    ),
    distribution.concentration_by_year: (
        panel(A=[0, 0], B=[1], C=[3], D=[4]),
        [
            (2010, 4, 2.0, 2 * 27 / 32 - 5 / 4, 26 / 64, 1.0),
            (2011, 1, 0.0, None, None, None),
        ],
    ),
    distribution.quintile_transitions: (
        panel(A=[1, 9], B=[2, 2], C=[3], D=[4], E=[5], F=[6, 6]),
        [(2011, 1, 4, 1, 0.5), (2011, 1, 1, 1, 0.5), (2011, 5, 2, 1, 1.0)],
    ),
    distribution.growth_outliers: (
        panel(
            A=[100, 100],
            B=[100, 101],
            C=[100, 102],
            D=[100, 104],
            E=[100, 202],
            F=[0, 9],
        ),
        [("E", 2011, 102.0, 2.0, 0.6745 * 100 / 2)],
    ),
}

REGION_EXAMPLES = {
    regions.regional_rollup: (
        make_accounts_tables(
            BY_ID,
            (3, 2010, 1),
            (3, 2010, 1),
            (4, 2010, 4),
            (99, 2010, 2),
            (1, 2010, -5),
        ),
        [
            ("country", 2010, None, None, None, 8.0, 2, 1.0),
            ("region", 2010, "Norte", None, None, 6.0, 2, 0.75),
        ]
        + [
            ("state", 2010, "Norte", "BB", None, 6.0, 2, 0.75),
            ("microregion", 2010, "Norte", "BB", 20, 6.0, 2, 0.75),
        ]
        + [
            (level, 2010, None, None, None, 2.0, 0, 0.25)
            for level in ("region", "state", "microregion")
        ],
    ),
    regions.top_municipalities_by_state: (
        make_accounts_tables(
            BY_ID, (1, 2010, 1), (2, 2010, 1), (2, 2010, 2), (3, 2010, 0), (99, 2010, 9)
        ),
        [("AA", 2010, 1, 2, "Óleo", 3.0, 0.75), ("AA", 2010, 2, 1, "Una", 1.0, 0.25)]
        + [("BB", 2010, 1, 3, "Três", 0.0, None)],
    ),
    regions.gdp_per_capita: (
        make_accounts_tables("municipio_id ano pib_total", (1, 2006, 7), (1, 2012, 10))
        | {
            "population_counts": [
                (1, 2010, 900, date(2011, 1, 1)),
                (1, 2010, 500, date(2012, 1, 1)),
                (1, 2012, 0, date(2013, 1, 1)),
                (1, 2013, 100, date(2014, 1, 1)),
            ]
        },
        [(1, 2006, 7.0, None, None, None), (1, 2012, 10.0, 2010, 500, 20.0)],
    ),
    regions.inequality_decomposition: (
        make_accounts_tables(
            "municipio_id ano pib_total",
            (1, 2010, 1),
            (2, 2010, 1),
            (3, 2010, 2),
            (4, 2010, 4),
        ),
        [(2010, 4, _THEIL_TOTAL, _THEIL_BETWEEN, _THEIL_TOTAL - _THEIL_BETWEEN)],
    ),
    sectors.sector_specialization: (
        make_accounts_tables(
            f"municipio_id ano {SECTORS}",
            (1, 2010, 3, 1, None, "-"),
            (2, 2010, 0, 2, 2, 0),
            (3, 1, 0, 0, 0, 0),
        ),
        [
            (1, 2010, 4.0, "agropecuaria", 0.75, 2.0, 0.625),
            (2, 2010, 4.0, "industria", 0.5, 4 / 3, 0.5),
        ],
    ),
    sectors.shift_share: (
        make_accounts_tables(
            f"{BY_ID} vab_industria",
            (1, 2010, 10, 20),
            (3, 2010, 10, None),
            (1, 2021, 60, 20),
        ),
        [
            ("AA", "agropecuaria", 10.0, 60.0, 10.0, 10.0, 30.0),
            ("BB", "agropecuaria", 10.0, 0.0, 10.0, 10.0, -30.0),
            ("AA", "industria", 20.0, 20.0, 20.0, -20.0, 0.0),
        ],
    ),
    borders.neighbour_autocorrelation: (
        make_accounts_tables(
            BY_ID, (1, 2021, 9), (2, 2021, 9), (3, 2021, 1), (4, 2021, 1), (1, 2020, 5)
        )
        | _FOUR_NODE_CHAIN,
        [(2021, 4, 3, 1 / 3), (2020, 1, 0, None)],
    ),
    borders.farm_hot_spots: (
        make_accounts_tables(
            BY_ID, (1, 2021, 9), (2, 2021, 9), (3, 2021, 1), (4, 2021, 1)
        )
        | {"borders": [(1, 2), (1, 3), (1, 4)]},
        [(1, 1.0, 3, -1 / 3, "high outlier"), (2, 1.0, 1, 1.0, "hot spot")]
        + [(3, -1.0, 1, 1.0, "low outlier"), (4, -1.0, 1, 1.0, "low outlier")],
    ),
    borders.farm_belts: (
        make_accounts_tables(
            f"{BY_ID} vab_servicos",
            (1, 2021, 5, 1),
            (2, 2021, 2, 1),
            (3, 2021, 1, 1),
            (4, 2021, 3, 1),
        )
        | _FOUR_NODE_CHAIN,
        [(1, 1, 2, 7.0), (2, 1, 2, 7.0), (4, 4, 1, 3.0)],
    ),
    splits.comparable_area_growth: (
        make_accounts_tables(
            BY_ID, (3, 2010, 10), (3, 2013, 5), (2, 2013, 7), (1, 2013, 1)
        )
        | {
            "territory_splits": [
                (2, 3, 2012),
                (4, 2, None),
                (1, 99, 2012),
                (4, 99, 2012),
            ]
        },
        [
            (2, 2010, 3, 10.0, None, None),
            (2, 2013, 3, 12.0, 10.0, 20.0),
            (1, 2013, 1, 1.0, None, None),
        ],
    ),
}

QUALITY_EXAMPLES = {
    coverage.estimated_reports: (
        make_accounts_tables(
            BY_ID,
            *make_yearly_rows(1, 2010, 1, 2, 6, 3, 3, 6),
            *make_yearly_rows(2, 2010, 10, None, None, None, 7),
            *make_yearly_rows(3, 2011, 4, None, 5),
        ),
        [
            (2, 2011, "AA", 10.0, 2.0, 20.0),
            (2, 2012, "AA", 20.0, 3.0, 60.0),
            (2, 2013, "AA", 60.0, 0.5, 30.0),
        ]
        + [(2, 2015, "AA", 7.0, 2.0, 14.0), (3, 2012, "BB", 4.0, None, 4.0)],
    ),
    coverage.missing_reports: (
        make_accounts_tables(
            BY_ID,
            *make_yearly_rows(1, 2010, "n/d", *[1] * 11),
            *make_yearly_rows(2, 2020, 1, 1),
            *make_yearly_rows(3, 2018, "-", 1, None, 1),
        )
        | {"territory_splits": [(2, 1, 2019), (3, 1, None), (4, 1, None)]},
        [(1, 2010, "AA", "Una", 1), (2, 2019, "AA", "Óleo", 0)]
        + [(3, 2020, "BB", "Três", 0), (4, 2021, "BB", "Quatro", 0)],
    ),
    coverage.repaired_panel: (
        make_accounts_tables(
            f"uf nome_do_municipio {BY_ID}",
            *[("AA", "Óleo", 2, 2010, "1,5")] * 2,
            ("AA", "OLEOS", None, 2010, 2),
            ("AA", "Nenhures", 99, 2010, 4),
        ),
        [(2, 2010, 3.5, 2, 1), (None, 2010, 4.0, 1, 0)],
    ),
    rows.deduced_amounts: (
        make_accounts_tables(
            AMOUNTS,
            (1, "n/d", 3, 4, 5, 20),
            (1, 2, 3, 4, 5, None),
            (1, 2, 3, 4, 5, 99),
            ("-", "-", 3, 4, 5, 20),
        ),
        [(0, "vab_industria", "n/d", 7.0), (1, "pib_total", None, 15.0)],
    ),
    rows.accounts_identity_check: (
        make_accounts_tables(
            AMOUNTS, (1, 2, 3, 4, -5, 5.004), (1, 2, 3, 4, 5, 14), (1, 2, 3, 4, "-", 99)
        ),
        [(1, 14.0, 15.0, -1.0)],
    ),
    rows.daily_load_report: (
        make_accounts_tables(
            f"{BY_NAME} loaded_at",
            ("A", 2010, 2, JANUARY),
            (" ", "x", 3, JANUARY),
            ("A", 2010, -1, MARCH),
            (None, 2010, "?", MARCH),
        ),
        [
            (date(2024, 1, 1), 2, 2, 0, 0, 0, 1, 1, 5.0),
            (date(2024, 3, 1), 2, 0, 0, 1, 1, 0, 1, 0.0),
        ],
    ),
    rows.decimal_comma_recovery: (
        make_accounts_tables(
            BY_NAME,
            *[
                ("a", 2010, raw_value)
                for raw_value in ("1.234,5", "1.25", "-2,5", "12.34,5")
            ],
        ),
        [("A", 2010, 1235.75, 1)],
    ),
    rows.resent_row_removal: (
        make_accounts_tables(
            BY_NAME,
            ("a", 2010, 2),
            ("a", 2010, 2),
            ("A", 2010, 2),
            (None, None, "-"),
            (None, None, "-"),
        ),
        [(2010, 3, 1, 6.0, 4.0), (None, 2, 1, 0.0, 0.0)],
    ),
    names.merged_spellings: (
        panel(**{"ÓLEO": [1, 2], "OLEO\t": [None, 4], "OLEOS": [8]}),
        [("ÓLEO", 2010, 1.0, 1), ("ÓLEO", 2011, 6.0, 2), ("OLEOS", 2010, 8.0, 1)],
    ),
    names.homonym_report: (
        make_accounts_tables(
            f"nome_do_municipio {BY_ID}",
            ("una", 1, 1, 1),
            ("UNA ", 3, 2, 3),
            ("Una", 99, 1, 5),
            ("Só", 2, 1, 1),
        ),
        [("UNA", 1, "AA", 2, 1.0, 0.25), ("UNA", 3, "BB", 2, 3.0, 0.75)],
    ),
    ids.id_integrity: (
        make_accounts_tables("municipio_id", (1,), (1,), (None,), (98,), (98,), (99,))
        | {"borders": [(1, 99), (2, 99)]},
        [("bronze_accounts", "municipio_id", 6, 1, 3, 2, 1)]
        + [
            ("borders", "municipio_id", 2, 0, 0, 0, 2),
            ("borders", "neighbour_id", 2, 0, 2, 1, 0),
        ],
    ),
    columns.bronze_column_profile: (
        make_accounts_tables("ano", ("9",), ("9",), ("10",), ("é 𝐀",), (None,)),
        [("ano", 5, 1, 3, "10", "é 𝐀", 3)]
        + [
            (name, 5, 5, 0, None, None, None)
            for name in f"uf nome_do_municipio {AMOUNTS} nota".split()
        ],
    ),
    layers.silver_refresh_diff: (
        panel(A=[100, 100, 100])
        | make_accounts_tables(
            BY_NAME, ("a", 2010, 101), ("a", 2011, 102), ("b", 2010, 1)
        ),
        [
            ("A", 2011, "changed", 100.0, 102.0),
            ("A", 2012, "removed", 100.0, None),
            ("B", 2010, "added", None, 1.0),
        ],
    ),
    layers.layer_reconciliation: (
        make_accounts_tables(
            BY_NAME,
            ("a", 2010, 1),
            ("A", 2010, 2),
            ("a", 2011, 4),
            ("b", 2011, -1),
            ("b", "x", "x"),
        ),
        [(2010, 2, 0, 3.0, 1, 3.0, 3.0, 1, 0), (2011, 2, 1, 4.0, 1, 4.0, 4.0, 1, 1)]
        + [(None, 1, 1, 0.0, 0, 0.0, 0.0, 0, 0)],
    ),
}

REVISION_EXAMPLES = {
    versions.panel_as_of: (
        _PANEL_WITH_REVISIONS,
        [("A", 2010, 12.0, 1), ("B", 2010, 27.0, 3), ("D", 2010, 1.0, None)],
    ),
    versions.revision_sizes: (
        _PANEL_WITH_REVISIONS,
        [(2010, 2, 1, 1, 20.0, 30.0, 5.0)],
    ),
    versions.totals_by_vintage: (
        _PANEL_WITH_REVISIONS,
        [
            (date(2024, 1, 1), 2010, 4, 48.0),
            (date(2024, 3, 1), 2010, 3, 40.0),
            (date(2024, 9, 1), 2010, 3, 43.0),
        ],
    ),
    versions.revision_history: (
        _PANEL_WITH_REVISIONS,
        [("A", 2010, None, JANUARY, 10.0, None), ("A", 2010, JANUARY, MARCH, 12.0, 1)]
        + [("A", 2010, MARCH, None, 15.0, 2)]
        + [("B", 2010, None, MARCH, 30.0, None), ("B", 2010, MARCH, None, 27.0, 3)]
        + [("C", 2010, None, MARCH, 5.0, None), ("D", 2010, None, None, 1.0, None)],
    ),
}

FILE_AND_MART_EXAMPLES = {
    deliveries.csv_header_normalization: (
        make_csv_lines_table(' Ano,"Pib,  Total",ANO\n1,2,3'),
        [
            (0, 1, " Ano", "ano", True),
            (0, 2, "Pib,  Total", "pib__total", False),
            (0, 3, "ANO", "ano", True),
        ],
    ),
    deliveries.csv_schema_inference: (
        make_csv_lines_table('a,b,c,d,e\n 1,1,1,1,""\n\n-2,2147483648,1e3,x'),
        [
            (0, 1, "int", 2),
            (0, 2, "bigint", 2),
            (0, 3, "double", 2),
            (0, 4, "string", 2),
            (0, 5, "string", 0),
        ],
    ),
    deliveries.csv_delivery_check: (
        make_csv_lines_table(
            'Ano,Nome do Município,Valor adicionado bruto da Agropecuária\n1,"a,b",2\n\nFim\n,,,',
            "Ano,ANO",
        ),
        [
            (0, True, "", 0, 3, 1, 1),
            (
                1,
                False,
                "nome_do_município,valor_adicionado_bruto_da_agropecuária",
                1,
                0,
                0,
                0,
            ),
        ],
    ),
    marts.sector_star_schema: (
        make_accounts_tables(
            f"{BY_ID} vab_industria",
            (1, 2010, 1, "-"),
            (1, 2010, 2, -1),
            (99, 2011, -1, 4),
            (None, 2011, -1, 5),
        )
        | {"price_levels": [(2010, 100.0)]},
        [(1, 2010, "agropecuaria", 3.0, 2, "Una", "AA", "Norte", 100.0)]
        + [(None, 2011, "industria", 9.0, 2, None, None, None, None)],
    ),
    marts.output_by_size_class: (
        panel(A=[0], B=[999], C=[1000], D=[5e6]),
        [
            (2010, "very small", 0, 2, 999.0),
            (2010, "small", 1000, 1, 1000.0),
            (2010, "very large", 10**6, 1, 5e6),
        ],
    ),
    marts.wide_year_export: (
        panel(**{'A,"B"': [0, *[None] * 10, 0.1, 7]}),
        [('A,"B"', 0.0, *[None] * 10, 0.1, 1)],
    ),
}

EXAMPLES = (
    SERIES_EXAMPLES
    | RANKING_EXAMPLES
    | REGION_EXAMPLES
    | QUALITY_EXAMPLES
    | REVISION_EXAMPLES
    | FILE_AND_MART_EXAMPLES
)
