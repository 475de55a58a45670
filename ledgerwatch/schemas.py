"""Fixed schemas for the source tables and lake layers.

All timestamps are UTC wall-clock values (``timestamp_ntz``), so results do not depend
on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
REPORT_MONEY = DecimalType(20, 2)
TOTAL_MONEY = DecimalType(28, 2)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` plus ``fields``, which may override inherited types."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType([StructField(*field) for field in (inherited | fields).items()])


SOURCE_EVENTS = struct(
    event_id=TEXT,
    cliente_id=TEXT,
    cuenta_id=TEXT,
    monto=MONEY,
    moneda=TEXT,
    estado=TEXT,
    ts=TIME,
)
TRANSACTIONS = struct(SOURCE_EVENTS, hash_evento=TEXT, procesado_en=TIME)

_CLIENT = struct(cliente_id=TEXT, nombre=TEXT, rut=TEXT, email=TEXT, kyc_status=TEXT)
_ACCOUNT = struct(cuenta_id=TEXT, cliente_id=TEXT, tipo_cuenta=TEXT, saldo=MONEY)
CLIENTS = struct(_CLIENT, fecha_registro=TIME)
ACCOUNTS = struct(_ACCOUNT, fecha_apertura=TIME)
REQUESTS = struct(
    solicitud_id=LONG,
    recibido_en=TIME,
    cliente=_CLIENT,
    cuenta=_ACCOUNT,
    anonimizar=TEXT,
)
ERASURES = struct(cliente_id=TEXT, solicitado_en=TIME)

PREDICTIONS = struct(
    id=LONG,
    transaction_id=TEXT,
    probabilidad_sospechosa=DOUBLE,
    prediccion_binaria=INT,
    timestamp_prediccion=TIME,
)

REPORTS = struct(
    reporte_id=TEXT,
    periodo=TEXT,
    total_transacciones=INT,
    total_monto_clp=REPORT_MONEY,
    total_alertas=INT,
    hash_integridad=TEXT,
    fecha_generacion=TIME,
    contenido_json=TEXT,
)
# Reports written by this library use 64-bit counts because one month can exceed two billion rows.
WIDE_REPORTS = struct(REPORTS, total_transacciones=LONG, total_alertas=LONG)
# One row per report document line. solo_partes marks a report issued without a row in the reports table.
REPORT_PARTS = struct(
    reporte_id=TEXT, periodo=TEXT, parte=LONG, texto=TEXT, solo_partes=BOOLEAN
)

COLUMN_CATALOG = struct(
    table_schema=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    ordinal_position=INT,
)
GRANTS = struct(grantee=TEXT, table_schema=TEXT, table_name=TEXT, privilege_type=TEXT)
ROLE_POLICIES = struct(
    rol=TEXT, debe_tener=ArrayType(TEXT), no_debe_tener=ArrayType(TEXT)
)

# The unique key of a Kafka record, and the sort key for arrival order.
RECORD_KEY = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *RECORD_KEY)

RECORD = struct(kafka_partition=INT, kafka_offset=LONG, kafka_timestamp=TIME)
EVENT = struct(
    event_id=TEXT,
    cliente_id=TEXT,
    cuenta_id=TEXT,
    monto=DOUBLE,
    moneda=TEXT,
    estado=TEXT,
)
MESSAGES = struct(RECORD, kafka_value=TEXT)
BRONZE = struct(MESSAGES, EVENT, ts_texto=TEXT, hash_evento=TEXT)
TYPED_EVENTS = struct(RECORD, EVENT, ts=TIME, hash_evento=TEXT)
SILVER = struct(TYPED_EVENTS, capa=TEXT, procesado_en=TIME)
QUARANTINE = struct(
    kafka_partition=INT,
    kafka_offset=LONG,
    event_id=TEXT,
    motivos=TEXT,
    kafka_value=TEXT,
)
UNLOADABLE = struct(TYPED_EVENTS, motivos=TEXT)

GOLD_TOTALS = struct(
    periodo=TEXT,
    estado=TEXT,
    moneda=TEXT,
    total_transacciones=LONG,
    total_monto=DOUBLE,
    monto_promedio=DOUBLE,
    monto_maximo=DOUBLE,
    monto_minimo=DOUBLE,
)
GOLD = struct(GOLD_TOTALS, generado_en=TIME)
MERGED_TOTALS = struct(GOLD_TOTALS, agregadas=LONG)

SOURCE_TABLES = {
    "transacciones_procesadas": TRANSACTIONS,
    "transacciones_respaldo": TRANSACTIONS,
    "mensajes": MESSAGES,
    "eventos_origen": SOURCE_EVENTS,
    "clientes": CLIENTS,
    "cuentas": ACCOUNTS,
    "solicitudes": REQUESTS,
    "predicciones_modelo": PREDICTIONS,
    "reportes_regulatorios": REPORTS,
    "reportes_respaldo": REPORTS,
    "catalogo_columnas": COLUMN_CATALOG,
    "permisos_roles": GRANTS,
    "politica_roles": ROLE_POLICIES,
}
