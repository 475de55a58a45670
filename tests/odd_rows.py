"""A small dataset full of edge cases. All of it is made up for the tests, the damaged text included."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    account,
    client,
    event,
    messages,
    prediction,
    report,
    make_request,
    transaction,
)

MICROSECOND = timedelta(microseconds=1)
APRIL = datetime(2025, 4, 1)
BACKUP_TIME = datetime(2024, 7, 1)
SPECIAL_CHARS_TEXT = 'a"b\\u001F\t\x1f\x7fñ口💳'


def _build_transactions():
    return [
        transaction("e1"),
        transaction("threshold", "10000000", cliente_id="blocked"),
        transaction("below", "9999999.99", cliente_id=None, cuenta_id=None),
        transaction(
            "tied-a",
            "1000000",
            estado="REJECTED",
            cliente_id="unknown",
            cuenta_id="unknown",
        ),
        transaction(
            "tied-B", "1000000", estado="REJECTED", cliente_id="blocked", moneda="USD"
        ),
        transaction("split-a", "9999999.99", moneda="EUR", cuenta_id="a3"),
        transaction("split-b", "0.01", moneda="EUR", estado="PENDING"),
        transaction(
            "reversed", "1000000", estado="REVERSED", moneda="usd", cuenta_id="a2"
        ),
        transaction(
            "month-end", "0.01", ts=APRIL - MICROSECOND, procesado_en=NOON + MICROSECOND
        ),
        transaction(
            "month-start", "20000000.50", ts=APRIL, cliente_id=None, estado="PENDING"
        ),
        transaction("clock-change", ts=datetime(2024, 9, 8, 0, 30), cuenta_id="a2"),
        transaction(
            "long-ago",
            ts=datetime(1999, 12, 31),
            procesado_en=BACKUP_TIME - MICROSECOND,
        ),
        transaction(
            SPECIAL_CHARS_TEXT,
            "12345678.90",
            cliente_id=SPECIAL_CHARS_TEXT,
            procesado_en=BACKUP_TIME,
        ),
        transaction("", cliente_id="", hash_evento="d41d8cd98f00b204e9800998ecf8427e"),
        transaction("altered", hash_evento="f" * 64),
        *(
            transaction(
                f"page-{n}", cuenta_id="CTA-000000001", ts=APRIL - n // 2 * MICROSECOND
            )
            for n in range(20)
        ),
    ]


def _build_messages():
    week_ago = NOON - timedelta(hours=168)
    records = messages(
        event("just-in-time", timestamp=week_ago.isoformat()),
        event(
            "just-late",
            timestamp=(week_ago + timedelta(seconds=1) - MICROSECOND).isoformat(),
        ),
        event("just-late", monto=7.0),
        event("e1"),
        event("altered"),
        event("twice", cliente_id="unknown"),
        event("twice", monto=10_000_000.0),
        event("twice", monto=10_000_000.0),
        event("damaged-first", hash_evento="0" * 64),
        event("damaged-first", moneda=" usd "),
        event("no-hash", hash_evento=None, cliente_id="blocked"),
        event(SPECIAL_CHARS_TEXT, cliente_id=None, cuenta_id=None, monto=12345678.5),
        event(None, monto=-1.0, moneda="pesos", estado="approved", timestamp=None),
        event("quoted", monto="100.0"),
        *(
            event(f"amount-{amount}", monto=amount)
            for amount in (0.0, 0.004, 0.005, 1.005, 1e-05, 2.5e16, 1e23)
        ),
        *(
            event(f"time-{timestamp}", timestamp=timestamp)
            for timestamp in (
                "2025-03-10",
                "2025-02-30",
                "2025-04-01T01:00:00+02:00",
                "2031-01-01 00:00:00Z",
                "",
            )
        ),
        json.dumps(event("cut-off"))[:-9],
        json.dumps(event("trailing")) + " {}",
        json.dumps([event("in-a-list")]),
        json.dumps(event("nested", extra={"monto": 1, "text": "}"}), indent=2) + "\n",
        "{}",
        "null",
        "",
        None,
    )
    offset_gap_records = [
        {**records[0], "kafka_partition": 7, "kafka_offset": 1 << shift}
        for shift in (0, 12, 31, 50)
    ]
    return records + offset_gap_records


def _build_requests():
    def make_client_payload(cliente_id, rut=None, **changes):
        return {
            "cliente_id": cliente_id,
            "nombre": "Alguien Ficticio",
            "rut": rut,
            **changes,
        }

    chained_conflicts = [
        make_request(
            20 + n, cliente=make_client_payload(f"chain-{n // 2}", f"r-{(n + 1) // 2}")
        )
        for n in range(9)
    ]
    return [
        make_request(
            1,
            cliente=make_client_payload("new", "1-9", kyc_status="verified"),
            anonimizar="blocked",
        ),
        make_request(
            2,
            cliente=make_client_payload("new", "stored"),
            cuenta={"cuenta_id": "a9", "cliente_id": "nobody"},
        ),
        *[
            make_request(
                3,
                cliente=make_client_payload("new", "1-9"),
                cuenta={"cuenta_id": "a9", "cliente_id": ""},
            )
        ]
        * 2,
        make_request(
            4,
            cliente=make_client_payload(""),
            cuenta={"cuenta_id": "a9", "cliente_id": "c1"},
            anonimizar="blocked",
        ),
        make_request(
            5,
            cliente=make_client_payload("c1"),
            cuenta={"cuenta_id": "a1", "cliente_id": "c1"},
            anonimizar="nobody",
        ),
        make_request(6, cliente={}, cuenta={}),
        make_request(
            7,
            cuenta={
                "cuenta_id": "a8",
                "cliente_id": "new",
                "tipo_cuenta": "",
                "saldo": Decimal(-1),
            },
        ),
        make_request(8),
        *chained_conflicts,
    ]


def _build_reports():
    alert = {
        **event("e1"),
        "tipo_alerta": "UMBRAL_CMF",
        "timestamp": "2025-03-10 12:00:00.000",
    }
    alert_entries = [
        alert,
        {**alert, "cliente_id": None},
        {**alert, "event_id": "gone"},
        7,
        None,
    ]
    well_typed_payload = {
        "reporte_id": "r1",
        "periodo": "2025-03",
        "generado_por": "Oficina Ñ",
        "hash_integridad": "0" * 64,
        "total_alertas_regulatorias": 0.001,
        "estadisticas": {
            "total_transacciones": 1,
            "total_monto_clp": 99.995,
            "monto_promedio": 2.5e16,
        },
        "alertas_regulatorias": alert_entries,
    }
    type_mismatch_payload = {
        "estadisticas": {
            "total_transacciones": "1",
            "total_monto_clp": "100",
            "aprobadas": 1.5,
            "en_usd": 3,
        },
        "alertas_regulatorias": {"periodo": "2025-03"},
        "generado_por": 7,
        "reporte_id": "r2",
    }
    return [
        report("r1", contenido_json=json.dumps(well_typed_payload)),
        report(
            "r2",
            contenido_json=json.dumps(type_mismatch_payload),
            hash_integridad="0" * 32 + " " * 32,
        ),
        report(
            "r3",
            contenido_json='{"estadisticas": [1], "alertas_regulatorias": []}',
            periodo="2020-01",
        ),
        report("r4", contenido_json="[]", fecha_generacion=NOON - MICROSECOND),
        report("r5", periodo="1999-12"),
    ]


def _make_column_row(schema, table, column_name):
    column_key = {
        "table_schema": schema,
        "table_name": table,
        "column_name": column_name,
    }
    return {**column_key, "data_type": "text", "ordinal_position": 1}


def _make_grant_row(grantee, privilege=None, table=None):
    schema = "ventas" if table else None
    return {
        "grantee": grantee,
        "table_schema": schema,
        "table_name": table,
        "privilege_type": privilege,
    }


def build_edge_case_tables():
    """Return edge-case rows for every source table, keyed by table name."""
    columns = [
        ("ventas", "pagos", "monto_bruto"),
        ("ventas", "pagos", "teléfono"),
        ("ventas", "pagos", "SALDO"),
        ("ventas", "pagos", "clienteXid"),
        ("ventas", "predicciones_modelo", "id"),
        ("pg_catalog", "predicciones_modelo", "id"),
        ("pg_catalog", "predicciones_modelo", "NombreEmail"),
    ]
    return {
        "transacciones_procesadas": _build_transactions(),
        "transacciones_respaldo": [
            transaction("e1"),
            *[transaction("below", "1")] * 2,
            transaction("gone"),
        ],
        "mensajes": _build_messages(),
        "eventos_origen": [
            *[transaction("e1")] * 2,
            transaction("e1", "-5", ts=NOON - MICROSECOND),
            transaction(SPECIAL_CHARS_TEXT, "9999999999999.99", cliente_id=None),
            {"event_id": "bare", "ts": APRIL},
        ],
        "clientes": [
            client("c1", rut="stored", nombre=" Ñandú ǅ 蘭 𝒜٣-x "),
            client(
                "blocked", kyc_status="BLOCKED", rut="2-7", email="nadie@example.test"
            ),
            client("idle", kyc_status="PENDING"),
            client("dotted", rut="900.000.003-K"),
            client("undotted", rut="900000003-k"),
            client("zero-padded", rut="0.002-7"),
        ],
        "cuentas": [
            account("a1"),
            account("a2", tipo_cuenta="ahorro"),
            account("a3", cliente_id="unknown"),
        ],
        "solicitudes": _build_requests(),
        "predicciones_modelo": [
            prediction(1, "e1", 0.9, 1),
            prediction(2, "e1", 0.3, 0),
            prediction(3, "tied-a", 0.3, 1, at=APRIL),
            prediction(4, "tied-a", 0.905, 1),
            prediction(7, "reversed", 0.7, 0, at=APRIL - MICROSECOND),
            prediction(8, "gone", 0.5, 1),
            prediction(9, "below", 0.0, 1),
            prediction(10, "threshold", 1.0, 0),
        ],
        "reportes_regulatorios": _build_reports(),
        "catalogo_columnas": [_make_column_row(*column) for column in columns],
        "permisos_roles": [
            *[_make_grant_row("lector", "DELETE", "pagos")] * 2,
            _make_grant_row("lector", "INSERT", "pagos"),
            _make_grant_row("lector", "DELETE", "sin_catalogar"),
            _make_grant_row("LECTOR", "SELECT", "pagos"),
            _make_grant_row("vacio"),
        ],
        "politica_roles": [
            {
                "rol": "lector",
                "debe_tener": ["SELECT", None, "SELECT"],
                "no_debe_tener": ["DELETE", "DELETE", None],
            },
            {"rol": "vacio", "debe_tener": ["SELECT"], "no_debe_tener": [None]},
            {"rol": "ausente", "debe_tener": [], "no_debe_tener": []},
        ],
    }
