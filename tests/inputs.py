"""Landing-zone test data. All names, figures and malformed text are synthetic."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from mazorca.functions.dates import MONTH_NAMES
from mazorca.sources.landing import SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
NO_BREAK = "\N{NO-BREAK SPACE}"
PRICE_HEADER = "anio;mes;semana;cacao_grado_1;cacao_grado_2;cacao_grado_3"

METRICS = "\tPeso (t)\tFOB (USD miles)"
PRODUCT_SHEET = [
    "Producto\t2020\t2020\t2021\t2021\t2022\t2022\t2023",
    METRICS * 3 + "\tPeso (t)",
    " Cacao en grano \t1\t1\t1.200,5\t3.000\t1.300\t3.500,25\t9",
    "\t\t\t\t\t\t\t",
    "Atún\t1\t1\t-\t5\t\t\t9",
    "Café tostado\t1\t1\t10\t20\tn/d\t30\t9",
    "Coliflor\t1\t1\t7\t8\t0\t0\t9",
    "Banano con cacao\t1\t1\t1.5\t2\t3\t\t9",
]
PRODUCTION_REPORT = [
    "Informe de ejemplo",
    ";;;;;;;",
    "Región;Provincia;Tipo;Plantada;Cosechada;Producción;Ventas;",
    "TOTAL;;;9.999;9.999;9.999;9.999;",
    "Norte ; Álamo;Solo;1.200;1.000;850,5;800;",
    ";;Asociado;300;-;120;;",
    ";Brezo;Solo;50;40;-;10;",
    ";;Asociado;20;10;5;5;",
    "Sur;;Solo;70;60;30;25;",
    "Sur;Cañada;Solo;70;60;30;25;",
    "Fuente: ejemplo;;;;;;;",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_HUGE_ID = 2**62
_SENDER_IDS = [1, 1, 1, 2, 3, -4, 0, _HUGE_ID]
_COUNTRY_IDS = [1, 1, 1, 2, 3, 4, 99, 0, None, _HUGE_ID]
_EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "0",
        "-0,0",
        "-2,5",
        "+3",
        "5.",
        ",5",
        ".",
        "-",
        "1e2",
        "2,5E+01",
        "1e999",
        "1e",
    ),
    *("nan", "inf", "Infinity", "12d", "0x10", "1_0", "1.234,5", "1,2,3", "1 2", "n/d"),
    f"{NO_BREAK}7,25\N{EM SPACE}",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "4\r",
]
_PRODUCT_NAMES = [
    *(
        "Cacao en grano",
        "Cacao en grano",
        " Cacao en grano ",
        "CACAO EN GRANO",
        "Cacao en gramo",
    ),
    *(
        "Café verde",
        "Cafe\N{COMBINING ACUTE ACCENT} verde",
        "Coliflor",
        "Banano con cacao",
    ),
    *(
        "",
        " ",
        "a",
        "Ñame",
        "Palma 100%",
        "Madera d'oro",
        '"Rosa ""roja"""',
        '"Con\ttab"',
    ),
    "Flor \N{TULIP}",
    "Flor \N{FULLWIDTH TILDE}",
    "Licor " * 400,
]


def write_inputs(folder: Path, **tables: Sequence[Sequence[object]]) -> str:
    """Write the given tables as Parquet, and an empty table for every other input."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [definition.split() for definition in ddl.split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_price_file(
    file_id: int, sender_id: int, received_at: str, *lines: str
) -> tuple:
    """Build a ``price_files`` row with the standard header."""
    text = "\r\n".join([BOM + PRICE_HEADER, *lines])
    return file_id, sender_id, "precios.csv", datetime.fromisoformat(received_at), text


def make_product_file(file_id: int, received_at: str, *names: str) -> tuple:
    """Build a ``product_files`` row with one fact per product name."""
    lines = [
        "Producto\t2024\t2024",
        "\tPeso (t)\tFOB (USD miles)",
        *(f"{n}\t1\t2" for n in names),
    ]
    return (
        file_id,
        1,
        "productos.csv",
        datetime.fromisoformat(received_at),
        "\n".join(lines).encode(),
    )


def make_edge_case_inputs(seed: int) -> dict[str, list[tuple]]:
    """Generate small inputs with many duplicates, ties, nulls, extreme keys and malformed cells."""
    random = Random(seed)
    months = [(year, name) for year in (2023, 2024, 2025) for name in MONTH_NAMES]
    random.shuffle(months)
    return {
        "country_list": [
            *[(1, "Uno"), (1, "Uno"), (2, "Dos "), (2, "Ñandú"), (3, None), (4, "")],
            *[(None, "Nadie"), (_HUGE_ID, 'd\'Ivoire; "x"')],
        ],
        "period_list": [
            *(
                (key, name.title(), year)
                for key, (year, name) in enumerate(months[2:], start=1)
            ),
            *[(1, " ENERO" + NO_BREAK, 2023), (35, "marzo", 2024), (35, "marzo", 2024)],
            *[
                (36, "brumario", 2024),
                (37, None, 2024),
                (38, "mayo", None),
                (39, "mayo", 10**9),
            ],
            *[(0, "mayo", 2024), (None, "junio", 2024)],
        ],
        "export_rows": _random_export_rows(random),
        "price_files": _random_deliveries(random, _random_price_contents(random)),
        "product_files": _random_deliveries(random, _random_product_contents(random)),
        "product_labels": [
            *[("Café verde", "Café"), (" Café verde", "Café"), ("Coliflor", "Otros")],
            *[
                ("Ñame", "Otros"),
                ("Ñame", "Flores"),
                (None, "Cacao"),
                ("a", None),
                ("", "Otros"),
            ],
        ],
        "production_lines": [
            line
            for file_id in (-7, 0, 3, 4, 5, 6, _HUGE_ID)
            for line in _random_production_report(random, file_id)
        ],
        "saved_queries": [
            (
                1,
                " Precios",
                "Grado",
                "SELECT 1 series, nombre_grado label, 2 value FROM dim_grado",
            ),
            (2, None, None, None),
        ],
    }


def _random_number(random: Random) -> str:
    if random.random() < 0.15:
        return random.choice(_EDGE_CASE_NUMBERS)
    # Multiples of 0.25 sum exactly, so ties and zero sums do not depend on summation order.
    return str(random.randint(1, 60) / 4).replace(".", random.choice(",,,."))


def _random_timestamp(random: Random) -> datetime:
    # Two of these dates are daylight saving transitions in the session time zone.
    day = random.choice(
        ["2021-12-31", "2024-03-10", "2024-11-03", "2025-01-01", "2025-01-15"]
    )
    minutes = 30 * random.randint(-3, 200 if random.random() < 0.3 else 8)
    jitter = timedelta(minutes=minutes, microseconds=random.choice([0, 0, 0, 1]))
    return datetime.fromisoformat(day) + jitter


def _random_export_rows(random: Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        record_id = random.choice(
            [None, 0, 7, 7, 7, -_HUGE_ID, _HUGE_ID, *random.sample(range(400), 8)]
        )
        period_id = random.choice([None, *range(42)])
        sender_id = random.choice(_SENDER_IDS)
        weight, value = (
            None if random.random() < 0.03 else _random_number(random) for _ in range(2)
        )
        weight = "1024" if sender_id == 3 else weight
        country_id = random.choice(_COUNTRY_IDS)
        rows.append(
            (
                record_id,
                country_id,
                period_id,
                weight,
                value,
                sender_id,
                _random_timestamp(random),
            )
        )
    return rows + random.sample(rows, 100)


def _random_deliveries(random: Random, contents: list) -> list[tuple]:
    files = [(random.choice(_SENDER_IDS), content) for content in contents]
    files += [
        files[0],
        files[0],
        files[1],
        files[-1],
        *((1, content) for content in contents[:6]),
    ]
    file_ids = [_HUGE_ID, *random.sample(range(-50, 500), len(files) - 1)]
    return [
        (file_id, sender_id, "hoja.csv", _random_timestamp(random), content)
        for file_id, (sender_id, content) in zip(file_ids, files, strict=True)
    ]


def _random_price_text(random: Random) -> str:
    year = random.choice(["2020", "2024", "2024", "2025"])
    cell_generators = {
        random.choice(
            ["anio", "anio", " ANIO", '"Anío"', "Año"]
        ): lambda: random.choice(
            [year] * 12 + ["", f" {year}", "1899", "2024,0", "99999999999"]
        ),
        "Mes": lambda: random.choice(["ENERO", "enero ", "Marzo", "", "ene", '"a;b"']),
        "semana"
        + NO_BREAK: lambda: random.choice(
            [*map(str, range(12)), "52", "53", "54", "+3", "", "x", "2147483647"]
        ),
        "Cacao Grado 1": lambda: _random_number(random),
        "cacao_grado 2": lambda: _random_number(random),
        random.choice(
            ["CACAO_GRADO_3", "cacao_grado_3", "cacao_grado_1"]
        ): lambda: _random_number(random),
        random.choice(["", "Nota"]): lambda: random.choice(
            ["", '"sí; ""no""' + "x" * 9000 + '"']
        ),
    }
    header = random.sample(list(cell_generators), len(cell_generators))
    lines = [*[""] * random.randint(0, 1), ";".join(header)]
    for _ in range(random.choice([0, 10, 25, 25])):
        cells = [cell_generators[name]() for name in header] + ["sobra"]
        lines.append(";".join(cells[: random.choice([0, 3, 7, 7, 7, 7, 8])]))
    suffix = random.choice(["", "\r\n", "\n;;;"])
    return random.choice([BOM, ""]) + random.choice(["\n", "\r\n"]).join(lines) + suffix


def _random_price_contents(random: Random) -> list[str]:
    all_month_lines = [
        f"{year};x;{week};{_random_number(random)};{_random_number(random)};{_random_number(random)}"
        for year in (2023, 2024)
        for week in range(1, 53, 3)
    ]
    well_formed_csv = "\n".join([PRICE_HEADER, *all_month_lines])
    return [*(_random_price_text(random) for _ in range(24)), well_formed_csv, "", BOM]


def _random_product_text(random: Random) -> str:
    columns = [
        (str(y), m) for y in range(2020, 2027) for m in ("Peso (t)", "FOB (USD miles)")
    ]
    columns = random.sample(columns, 13) + [random.choice([*columns, ("", "PESO (T)")])]
    years, metrics = zip(*columns, strict=True)
    lines = [
        "",
        "\t".join(["Producto", *years, "2021"]),
        '\t""\t',
        "\t".join(["", *metrics]),
    ]
    for _ in range(random.choice([0, 8, 20, 20])):
        cells = [
            random.choice(_PRODUCT_NAMES),
            *(_random_number(random) for _ in range(16)),
        ]
        lines.append("\t".join(cells[: random.choice([1, 6, 15, 15, 15, 17])]))
    return random.choice(["\n", "\r\n"]).join(lines)


def _random_product_contents(random: Random) -> list[bytes]:
    encoders = [
        lambda text: text.encode("utf-8"),
        lambda text: text.encode("utf-8-sig"),
        lambda text: codecs.BOM_UTF16_LE + text.encode("utf-16-le"),
        lambda text: codecs.BOM_UTF16_BE + text.encode("utf-16-be"),
        lambda text: text.encode("latin-1", "replace"),
        lambda text: text.encode("utf-8-sig") + b"\xe9",
    ]
    shared_text = _random_product_text(random)
    return [
        *(encode(shared_text) for encode in encoders),
        *(encode(_random_product_text(random)) for encode in encoders * 2),
        *(b"\xff\xfeA", b"\xff\xfe\x00\xd8A\x00", b"\xfe\xff\xdc\x00", b"\xed\xa0\x80"),
        *(
            b"Producto\t2021",
            b"a;b\nc;d\ne;f",
            codecs.BOM_UTF16_BE,
            codecs.BOM_UTF8 * 2,
            b"",
        ),
    ]


def _random_production_report(random: Random, file_id: int) -> list[tuple]:
    lines = [
        random.choice(["Título", ""]),
        random.choice([";;", ""]),
        "",
        "Región;Provincia",
    ]
    for _ in range(0 if file_id == 4 else 70):
        cells = [
            random.choice(
                ["", "", "", "Norte", " NORTE", "Sur", "Total ", " ", '"Este; alto"']
            ),
            random.choice(
                ["", "", "", "Álamo", "ÁLAMO" + NO_BREAK, "Brezo", " ", '""']
            ),
            random.choice(["", "Solo", "solo ", "Asociado"]),
            *(_random_number(random) for _ in range(5)),
        ]
        lines.append(";".join(cells[: random.choice([0, 2, 6, 7, 7, 7, 7, 8])]))
    output_lines = lines[:2] if file_id == 5 else lines
    line_numbers = sorted(random.sample(range(-20_000, 90_000), len(output_lines)))
    year = None if file_id == 0 else 2023 + file_id % 3
    encoded = (line.encode("latin-1", "replace") for line in output_lines)
    return [
        (file_id, line_no, year, line)
        for line_no, line in zip(line_numbers, encoded, strict=True)
    ]
