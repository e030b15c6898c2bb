"""Definitions of the eleven warehouse tables. The first column of each is its primary key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mazorca.operators.columns import cast_by_position


@dataclass(frozen=True)
class Table:
    """A table's schema and referenced dimensions. Foreign keys share the dimension key's name."""

    name: str
    ddl: str
    dimensions: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [definition.split()[0] for definition in self.ddl.split(",")]

    @property
    def key(self) -> str:
        """The primary key."""
        return self.columns[0]

    @property
    def properties(self) -> dict[str, str]:
        """Primary and foreign keys as catalog properties. They are informational, not enforced."""
        foreign_keys = {
            f"foreign_key.{dim.key}": f"{dim.name}({dim.key})"
            for dim in self.dimensions
        }
        return {"primary_key": self.key, **foreign_keys}

    def bind(self, df: DataFrame) -> DataFrame:
        """Rename and cast the columns of ``df`` by position to match this table's schema."""
        return cast_by_position(df, StructType.fromDDL(self.ddl))


# Existing dashboards depend on these table names, column names and types.
DIM_PRODUCT = Table(
    "dim_producto",
    "producto_id string, nombre_producto string, categoria string, unidad_medida string",
)
FACT_PRODUCTS = Table(
    "fact_exportaciones",
    "id_exportacion bigint, producto_id string, anio int, "
    "peso_toneladas double, valor_fob_miles_usd double",
    (DIM_PRODUCT,),
)

# Auxiliary lineage table: the file, line and load of each product fact added by a single batch.
PRODUCT_LINEAGE_TABLE = "product_fact_origins"

DIM_COUNTRY = Table("dim_pais", "id_pais bigint, nombre_pais string")
DIM_PERIOD = Table("dim_periodo", "id_periodo bigint, descripcion string")
FACT_COUNTRIES = Table(
    "fact_exportaciones_pais",
    "id_exportacion bigint, id_pais bigint, id_periodo bigint, "
    "peso_t_miles double, fob_usd_miles double",
    (DIM_COUNTRY, DIM_PERIOD),
)

DIM_PRICE_PERIOD = Table(
    "dim_periodo_precio", "id_periodo_precio int, anio int, mes string"
)
DIM_GRADE = Table("dim_grado", "id_grado int, nombre_grado string")
FACT_PRICES = Table(
    "fact_precios_fob",
    "id_precio bigint, id_periodo_precio int, id_grado int, semana int, valor_fob double",
    (DIM_PRICE_PERIOD, DIM_GRADE),
)

DIM_PROVINCE = Table(
    "dim_provincia", "id_provincia string, nombre_provincia string, region string"
)
DIM_CROP_TYPE = Table(
    "dim_tipo_cultivo", "id_tipo_cultivo string, nombre_tipo_cultivo string"
)
FACT_PRODUCTION = Table(
    "fact_produccion_superficie",
    "id_registro bigint, id_provincia string, id_tipo_cultivo string, "
    "sup_plantada_ha double, sup_cosechada_ha double, produccion_tm double, ventas_tm double",
    (DIM_PROVINCE, DIM_CROP_TYPE),
)

# Maps each table in a star schema to its DataFrame; empty if there is nothing to load.
Star = dict[Table, DataFrame]
