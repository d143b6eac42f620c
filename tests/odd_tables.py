"""Small input tables with a high proportion of edge cases. All names and malformed values are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from panelmill.streaming.corrections import REVISIONS_SCHEMA
from panelmill.streaming.loads import ACCOUNTS_SCHEMA
from tests.helpers import arrow_table

SCHEMAS = {
    "bronze_accounts": ACCOUNTS_SCHEMA,
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "silver_panel": "municipio string, ano int, pib double",
    "panel_revisions": REVISIONS_SCHEMA,
    "municipalities": "municipio_id bigint, nome string, uf string, microregion_id bigint",
    "population_counts": "municipio_id bigint, ano int, residents bigint, published_on date",
    "borders": "municipio_id bigint, neighbour_id bigint",
    "territory_splits": "child_id bigint, parent_id bigint, split_year int",
    "federal_states": "uf string, nome string, regiao string",
    "price_levels": "ano bigint, price_level double",
}

OFFICIAL_NAMES = [
    "São Luís",
    "Sao Luiz",
    "Óleo",
    "Oleos",
    "Unaí",
    "Una",
    "A",
    "B",
    "Vila d'Oeste, a Velha",
    "Xá" * 200,
]
NAMES = [
    *OFFICIAL_NAMES,
    *[
        " são luís ",
        "SAO  LUIS",
        "São Luís",
        "São Luís",
        "Óleo\t",
        "Óleo ",
        "Olee",
        "Uaní",
        "Unaíx",
    ],
    *[
        'Dito "Novo"',
        '"',
        "Barra\\",
        "Linha\nNova",
        "Linha\r\nVelha",
        "#Um",
        "null",
        "  ",
        "",
        None,
    ],
]
YEARS = [2010, 2011, 2012, 2013, 2015, 2016, 2017, 2019, 2020, 2021]
EDGE_CASE_YEARS = [
    " 2021",
    "2020\t",
    "2020.0",
    "2010.7",
    "2021.",
    "+2010",
    "-3",
    "0",
    "2O21",
    "2e3",
    "9999999999",
    "",
    None,
]
AMOUNTS = [
    "0",
    "1",
    "2.5",
    "10",
    "10.000",
    " 40 ",
    "\t7",
    "1.5e2",
    "+.5",
    "8.",
    "1000000",
    "3000000",
]
EDGE_CASE_AMOUNTS = [
    "-1",
    "-0.0",
    "1,5",
    "1.234,5",
    "-2,5",
    "12.34,5",
    "12d",
    "0x1p3",
    "1_0",
    "n/d",
    "-",
    " ",
    "",
    None,
]
NON_FINITE_AMOUNTS = ["NaN", "Infinity", "-Infinity"]
IDS = range(-1, 40)

HEADERS = [
    'Ano,Nome do Município,"Valor adicionado bruto da Agropecuária,"',
    '\tANO ,"Campo ""livre""",,valor adicionado bruto da agropecuária, Nome do Município',
    "Ano,Nome do Município,Valor adicionado bruto da Agropecuária,UF,uf, Uf,,",
    "Ano;Nome do Município;Valor adicionado bruto da Agropecuária",
    "Núm.  do lote,Nome do Município",
    "",
]
EDGE_CASE_CSV_LINES = [
    "",
    "  ",
    "Fim",
    ",",
    ',"",',
    '2010,"aberta,5',
    '2010,meio"a,b"fim,5',
    '2010,",5',
    "2011,Una,1,2,3,4",
]
TYPE_INFERENCE_LINES = [
    "a,b,c,d,e,f,g",
    '1,2147483648,1,1e3,"",1, ',
    ' -2 ,"1",9223372036854775808,NaN,,x',
    "+3",
]


def _generate_bronze_rows(rng: random.Random, finite: bool) -> list[tuple]:
    def random_amount() -> str | None:
        return rng.choice(AMOUNTS if rng.random() < 0.75 else EDGE_CASE_AMOUNTS)

    rows = []
    for _ in range(500):
        year = rng.choice(
            [*map(str, YEARS), "2021", "2021"]
            if rng.random() < 0.8
            else EDGE_CASE_YEARS
        )
        location = (
            rng.choice(["AA", "BB", " aa", "??", "", None]),
            rng.choice([*IDS, 77, None]),
            rng.choice(NAMES),
        )
        rows.append(
            [
                year,
                *location,
                *[random_amount() for _ in range(6)],
                rng.choice([None, None, 'a, "b"\nc']),
            ]
        )
    for row, amount in zip(rows, [] if finite else NON_FINITE_AMOUNTS):
        row[0], row[4], row[9] = "2013", amount, amount
    rows += rng.choices(rows, k=60)
    return [
        (7 * i, *row, datetime(2024, rng.randint(1, 12), 3, 2, 30))
        for i, row in enumerate(rows)
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def random_field(values: list) -> str:
        text = (
            rng.choice(
                [value for value in values if value is None or "\n" not in value]
            )
            or ""
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    years = [*map(str, YEARS), *EDGE_CASE_YEARS]
    amounts = AMOUNTS + EDGE_CASE_AMOUNTS
    layouts = [(years, NAMES, amounts), (years, NAMES, [None], amounts, NAMES)]
    files = [TYPE_INFERENCE_LINES, HEADERS[:1]]
    for i, header in enumerate(HEADERS):
        files.append(
            [
                header,
                *[",".join(map(random_field, layouts[i % 2])) for _ in range(40)],
                *EDGE_CASE_CSV_LINES,
            ]
        )
    rows = [
        (file_id, 3 * i - file_id, line)
        for file_id, lines in enumerate(files)
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_silver_rows(rng: random.Random, finite: bool) -> list[tuple]:
    keys = [
        (name, year)
        for name in [*NAMES, "A "]
        for year in [*YEARS, None]
        if rng.random() < 0.8
    ]
    rows = [
        (
            *key,
            rng.choice([0.0, 1.0, 2.0, 4.0, 5.0, 8.0, 8.0, 64.0, rng.uniform(1, 90)]),
        )
        for key in keys
    ]
    rows += [("Una", 1900, 3.0), ("Zero", 2000, 0.0), ("Zero", 2001, 0.0)]
    rows += [("Só", 2**31 - 1, 1.0), ("Só", -(2**31), 2.0)]
    if not finite:
        rows += [
            ("Una", 2014, math.nan),
            ("Sem fim", 2020, math.inf),
            ("Sem fim", 2021, math.nan),
        ]
    return rows


def _generate_revisions(rng: random.Random) -> list[tuple]:
    names = [name for name in NAMES if name is not None] + ["Nova"] + ["A"] * 10
    keys = [
        (rng.choice(names), rng.choice([2010, 2014, 2020, 2022])) for _ in range(300)
    ]
    changes = [
        (*key, rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT"]))
        for key in keys
    ]
    rows = []
    for revision_id, change in zip(
        rng.sample(range(-50, 900), 301), [*changes, ("Una", 1900, "delete")]
    ):
        value = rng.choice(
            [0.0, 1.0, 5.0, 8.0, 10.0, 64.0, 99.5, 99.5, -1.0, None, math.nan, math.inf]
        )
        published_at = datetime(2024, rng.choice([1, 3, 3, 9]), 10, 2, 30)
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 1.5, 86_400, 86_400.000001, 5_000_000])
        )
        rows.append(
            (revision_id, *change, value, published_at, published_at + delay, None)
        )
    return rows + rng.choices(rows, k=40)


def build_tables(finite: bool, seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for every table. With ``finite``, the silver and accounts tables contain no NaN or infinity."""
    rng = random.Random(seed)
    candidate_ids = [*IDS, 77]
    count_options = (
        candidate_ids,
        [2007, 2012, 2020],
        [None, 0, 50, 70, 900],
        [date(2023, 1, 1), date(2023, 2, 1)],
    )
    return {
        "bronze_accounts": _generate_bronze_rows(rng, finite),
        "csv_lines": _generate_csv_lines(rng),
        "silver_panel": _generate_silver_rows(rng, finite),
        "panel_revisions": _generate_revisions(rng),
        "municipalities": [
            (
                id_,
                rng.choice(OFFICIAL_NAMES),
                rng.choice(["AA", "AA", "BB", "CC"]),
                rng.choice([1, 2, None]),
            )
            for id_ in IDS
        ],
        "population_counts": [
            tuple(map(rng.choice, count_options)) for _ in range(240)
        ],
        "borders": [
            (5, 5),
            (5, 6),
            (6, 5),
            (6, 5),
            *[tuple(rng.choices(candidate_ids, k=2)) for _ in range(45)],
        ],
        "territory_splits": [
            *[
                (1, 1, 2015),
                (1, 2, 2015),
                (2, 1, 2015),
                (3, 1, 2017),
                (3, 1, 2017),
                (2, 3, 2020),
                (77, 3, 2012),
            ],
            *[
                (*rng.choices(candidate_ids, k=2), rng.choice([2011, 2016, 2020, None]))
                for _ in range(18)
            ],
        ],
        "federal_states": [
            ("AA", "Alta", "Norte"),
            ("BB", "Baixa", "Norte"),
            ("DD", "Deserta", "Sul"),
        ],
        "price_levels": [
            (2010, 100.0),
            (2011, 0.0),
            (2012, math.nan),
            (2013, 110.0),
            (2020, 150.0),
            (2021, 160.0),
        ],
    }


def write(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)
