"""Test the four warehouse loads on small synthetic input files, including every stored key."""

from __future__ import annotations

import logging

import pytest

from mazorca.plans import warehouse
from mazorca.sources.encodings import detect_file_encodings
from mazorca.sources.exports import scan_export_files
from mazorca.sources.files import read_numbered_lines
from mazorca.sources.landing import EXPORT_LAYOUT, SourceFiles, read_input
from mazorca.sources.product_sheets import ProductRules
from mazorca.sources.semicolon_files import SemicolonFiles, UnreadableFileError
from mazorca.storage.catalog import Database
from tests.comparison import collect_sorted_rows
from tests.inputs import METRICS, PRICE_HEADER, PRODUCT_SHEET, PRODUCTION_REPORT

EXPORT_HEADER = "id_exportacion;id_pais;id_periodo;Peso;FOB"


@pytest.fixture
def deliver(tmp_path):
    def write_file(name, lines, encoding="utf-8-sig"):
        (tmp_path / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode(encoding)
        )
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def stored(spark, database_name):
    return lambda table: collect_sorted_rows(spark.table(f"{database_name}.{table}"))


@pytest.fixture
def country_lists(deliver):
    return {
        "country_list": deliver(
            "c.csv", ["id_pais;nombre_pais", "1;Côte d'Ivoire", "2;Japón"]
        ),
        "period_list": deliver(
            "p.csv", ["id_periodo;Mes;Anio", "1;Mayo;2030", "2;Mayo;2031"]
        ),
    }


def test_countries_load_preserves_keys_and_fills_blanks_with_zero(
    spark, deliver, country_lists, database_name, stored, caplog
):
    exports = deliver(
        "e.csv", [EXPORT_HEADER, "1;1;1;10,50;42,00", "2;;2;7,00;x", "3;2;2;;1,00"]
    )
    with caplog.at_level(logging.INFO, "mazorca"):
        source = SourceFiles(export_rows=exports, **country_lists)
        warehouse.load_countries_star(spark, source, database_name)
    assert stored("dim_pais") == [(1, "Côte d'Ivoire"), (2, "Japón")]
    assert stored("dim_periodo") == [(1, "Mayo"), (2, "Mayo")]
    assert stored("fact_exportaciones_pais") == [
        (1, 1, 1, 10.5, 42.0),
        (2, 0, 2, 7.0, None),
        (3, 2, 2, 0.0, 1.0),
    ]
    assert "countries: 3 rows in fact_exportaciones_pais" in caplog.messages


@pytest.mark.parametrize("header", ["a;b;c;d", "a;b;c;d;e;f"])
def test_every_export_file_requires_five_columns(
    spark, deliver, country_lists, database_name, header
):
    files = [
        deliver("good.csv", ['a;b;"c;d";e;f', "1;1;1;1;1"]),
        deliver("bad.csv", [header]),
    ]
    with pytest.raises(ValueError, match=r"bad\.csv has \d columns"):
        source = SourceFiles(export_rows=files, **country_lists)
        warehouse.load_countries_star(spark, source, database_name)
    assert not spark.catalog.databaseExists(database_name)


def test_unreadable_export_files_are_reported_and_leave_tables_unchanged(
    spark, deliver, country_lists, database_name, stored
):
    # All files after the first two are deliberately malformed.
    valid_lines = [EXPORT_HEADER, '1.0; 2 ;;"3;4";n/d', "", "5"]
    files = {
        deliver("sound.csv", valid_lines): ("ok", 2),
        deliver("header only.csv", valid_lines[:1]): ("ok", 0),
        deliver("no bytes.csv", [], "utf-8"): ("empty", None),
        deliver("only a mark.csv", [""]): ("empty", None),
        deliver("latin.csv", ["a;b", "ñ;;;;;"], "latin-1"): ("not_utf8", None),
        deliver("narrow.csv", ["a;b;c;d", "1;1;1;7;10"]): ("bad_header", None),
        deliver("wide.csv", [*valid_lines, "1;1;1;7;10;99"]): ("wide_row", None),
        deliver("bad id.csv", [*valid_lines, "1;1.5;1;7;10"]): ("bad_id", None),
    }
    status_df = SemicolonFiles(spark, list(files), EXPORT_LAYOUT).verdicts.orderBy(
        "file_id"
    )
    assert status_df.select("status", "n_records").collect() == list(files.values())

    valid_path, header_only_path, *invalid_paths = files
    source = SourceFiles(export_rows=[valid_path, header_only_path], **country_lists)
    warehouse.load_countries_star(spark, source, database_name)
    with pytest.raises(UnreadableFileError) as exc_info:
        source = SourceFiles(export_rows=list(files), **country_lists)
        warehouse.load_countries_star(spark, source, database_name)
    assert [path for path in files if path in str(exc_info.value)] == invalid_paths
    assert stored("fact_exportaciones_pais") == [
        (1, 2, 0, None, None),
        (5, 0, 0, 0.0, 0.0),
    ]
    assert Database(spark, database_name).store.unused_folders() == []


def test_file_splits_and_quoted_newlines_preserve_all_records(
    scattered_spark, deliver, tmp_path
):
    long_file = deliver(
        "long.csv", ["", EXPORT_HEADER, *(f"{n};1;1;2;3" for n in range(1, 3000))]
    )
    deliver("quoted [1].csv", [EXPORT_HEADER, '0;1;1;"4\r\n";"\n5"', '-1;1;1;6";"7'])
    records = collect_sorted_rows(
        scan_export_files(scattered_spark, [str(tmp_path), long_file])
    )
    assert records[:2] == [(-1, 1, 1, None, None, 2), (0, 1, 1, 4, 5, 0)]
    assert records[2:] == [(n, 1, 1, 2, 3, 0) for n in range(1, 3000) for _ in range(2)]


def test_reads_empty_and_latin_1_sheets(spark, deliver):
    sheets = [deliver("b.tsv", [], "utf-8"), deliver("a.tsv", ["ñ"], "latin-1")]
    assert collect_sorted_rows(
        detect_file_encodings(spark, SourceFiles(product_files=sheets))
    ) == [
        (1, "UTF-8", False, 0, 0),
        (2, "ISO-8859-1", False, 3, 3),
    ]
    prices = [
        sheets[0],
        deliver("p.csv", [PRICE_HEADER, "2030;Año nuevo;1;4;3;2"], "latin-1"),
    ]
    loaded = warehouse.load_prices_star(spark, SourceFiles(price_files=prices))
    assert collect_sorted_rows(loaded.select("mes", "valor_fob")) == [
        ("Año nuevo", n) for n in (2, 3, 4)
    ]


def test_missing_file_fails_before_database_is_created(
    spark, tmp_path, country_lists, database_name
):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        source = SourceFiles(export_rows=str(tmp_path / "absent.csv"), **country_lists)
        warehouse.load_countries_star(spark, source, database_name)
    assert not spark.catalog.databaseExists(database_name)


def test_scan_distinguishes_blank_from_malformed_measures(spark, deliver, tmp_path):
    deliver("e.csv", [EXPORT_HEADER, f"{2**40};;1;;2,5", '2;1;1; ;"1;2"', "3;1"])
    assert collect_sorted_rows(scan_export_files(spark, [str(tmp_path)])) == [
        (2, 1, 1, None, None, 2),
        (3, 1, None, None, None, 0),
        (2**40, None, 1, None, 2.5, 0),
    ]
    with pytest.raises(FileNotFoundError):
        scan_export_files(spark, [str(tmp_path / "absent")])


def test_price_files_are_unioned_by_name_in_input_order(
    spark, deliver, database_name, stored
):
    first = ["anio;mes;semana;cacao_grado 3;cacao_grado_2;cacao_grado_1"]
    first += ["2030;MARZO;13;10.5;11.5;12.5", "2030;ABRIL;14;20;;22"]
    second = [
        " Anio;MES;Semana;Cacao Grado 1;cacao_grado_2",
        "2031;AGOSTO ;32; 32,25 ;abc",
    ]
    files = [deliver("z año 100%.csv", first), deliver("a.csv", second)]
    warehouse.load_prices_star(spark, SourceFiles(price_files=files), database_name)
    assert stored("dim_periodo_precio") == [
        (1, 2030, "MARZO"),
        (2, 2030, "ABRIL"),
        (3, 2031, "AGOSTO "),
    ]
    assert stored("dim_grado") == [(n, f"Cacao_Grado_{n}") for n in (1, 2, 3)]
    assert stored("fact_precios_fob") == [
        *[(1, 1, 1, 13, 12.5), (2, 1, 2, 13, 11.5), (3, 1, 3, 13, 10.5)],
        *[(4, 2, 1, 14, 22.0), (5, 2, 2, 14, 0.0), (6, 2, 3, 14, 20.0)],
        *[(7, 3, 1, 32, 32.25), (8, 3, 2, 32, None), (9, 3, 3, 32, 0.0)],
    ]


def test_price_column_missing_from_all_files_is_reported(spark, deliver, database_name):
    header = PRICE_HEADER.replace("semana", "week").replace("grado_3", "grade_3")
    source = SourceFiles(price_files=deliver("p.csv", [header]))
    with pytest.raises(ValueError, match="missing: semana"):
        warehouse.load_prices_star(spark, source, database_name)
    assert not spark.catalog.databaseExists(database_name)


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "utf-16"])
def test_products_load_identically_across_encodings(
    spark, deliver, database_name, stored, encoding
):
    source = SourceFiles(product_files=deliver("p.tsv", PRODUCT_SHEET, encoding))
    warehouse.load_products_star(spark, source, database_name)
    assert stored("dim_producto") == [
        ("P001", "Cacao en grano", "Cacao", "Toneladas"),
        ("P002", "Café tostado", "Otros", "Toneladas"),
        ("P003", "Coliflor", "Flores", "Toneladas"),
        ("P004", "Banano con cacao", "Cacao", "Toneladas"),
    ]
    assert stored("fact_exportaciones") == [
        (1, "P001", 2021, 1200.5, 3000.0),
        (2, "P001", 2022, 1300.0, 3500.25),
        (3, "P002", 2021, 10.0, 20.0),
        (4, "P003", 2021, 7.0, 8.0),
        (5, "P003", 2022, 0.0, 0.0),
        (6, "P004", 2021, 15.0, 2.0),
    ]
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {database_name}.fact_exportaciones").collect()
    )
    assert properties["primary_key"] == "id_exportacion"
    assert properties["foreign_key.producto_id"] == "dim_producto(producto_id)"


def test_years_categories_and_fallback_encoding_are_configurable(spark, deliver):
    sheet = deliver(
        "p.tsv", ["Producto\t2020\t2020", METRICS, "Atún “€”\t1\t2"], "cp1252"
    )
    rules = ProductRules(
        (2020,), (("atún", "Pesca"),), fallback_encoding="windows-1252"
    )
    loaded = warehouse.load_products_star(
        spark, SourceFiles(product_files=sheet), rules=rules
    )
    assert collect_sorted_rows(loaded) == [
        (1, "P001", 2020, 1.0, 2.0, "Atún “€”", "Pesca", "Toneladas")
    ]


def test_products_without_facts_fail_and_leave_tables_unchanged(
    spark, deliver, database_name, stored
):
    valid_source = SourceFiles(product_files=deliver("good.tsv", PRODUCT_SHEET))
    warehouse.load_products_star(spark, valid_source, database_name)
    for lines in ([], PRODUCT_SHEET[:2]):
        with pytest.raises(ValueError, match="no loadable figures"):
            source = SourceFiles(product_files=deliver("bad.tsv", lines, "utf-8"))
            warehouse.load_products_star(spark, source, database_name)
    assert len(stored("fact_exportaciones")) == 6


def test_production_load_fills_merged_cells_and_skips_empty_report(
    spark, deliver, database_name, stored, caplog
):
    for lines in (PRODUCTION_REPORT, PRODUCTION_REPORT[:4]):
        source = SourceFiles(production_lines=deliver("informe.csv", lines, "latin-1"))
        warehouse.load_production_star(spark, source, database_name)
    assert "no loadable line" in caplog.text
    assert stored("dim_provincia") == [
        ("PRV001", "Álamo", "Norte"),
        ("PRV002", "Brezo", "Norte"),
        ("PRV003", "Cañada", "Sur"),
    ]
    assert stored("dim_tipo_cultivo") == [("TC001", "Solo"), ("TC002", "Asociado")]
    assert stored("fact_produccion_superficie") == [
        (1, "PRV001", "TC001", 1200.0, 1000.0, 850.5, 800.0),
        (2, "PRV001", "TC002", 300.0, None, 120.0, None),
        (3, "PRV002", "TC002", 20.0, 10.0, 5.0, 5.0),
        (4, "PRV002", "TC001", 70.0, 60.0, 30.0, 25.0),
        (5, "PRV003", "TC001", 70.0, 60.0, 30.0, 25.0),
    ]


def test_report_year_is_parsed_from_file_name(spark, deliver):
    files = [
        deliver(name, ["x"], "latin-1")
        for name in ("fincas_2024.csv", "lote_120245.csv")
    ]
    lines = read_input(spark, SourceFiles(production_lines=files), "production_lines")
    assert collect_sorted_rows(lines.select("file_id", "anio")) == [
        (1, 2024),
        (2, None),
    ]


def test_line_numbers_do_not_depend_on_how_files_are_split(scattered_spark, deliver):
    files = {
        "z.txt": ["a\rb", ""],
        "a.txt": [f"ñ{n}" if n % 9 else "" for n in range(6000)],
    }
    paths = [deliver(name, lines, "latin-1") for name, lines in files.items()]
    numbered = read_numbered_lines(scattered_spark, paths)
    assert collect_sorted_rows(
        numbered.select("file_id", "file_name", "line_no", "line_bytes")
    ) == [
        (file_id, name, line_no, line.encode("latin-1"))
        for file_id, (name, lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
