"""Insert clients and accounts, applying column defaults, check constraints and key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import domain, schemas
from ledgerwatch.operators.claims import resolve_key_conflicts
from ledgerwatch.operators.constraints import (
    ACCOUNT_RULES,
    CLIENT_RULES,
    violates_any,
    extract_request_fields,
)
from ledgerwatch.operators.joins import key_flags, lookup
from ledgerwatch.sources.tables import AppendOnlyTable
from ledgerwatch.sources.workspace import materialize

_REQUEST_KEY = ["solicitud_id"]


def load_clients(requests: DataFrame, clients: AppendOnlyTable) -> DataFrame:
    """Insert requested clients in request order and return each request's outcome."""
    client_requests = extract_request_fields(requests, "cliente").fillna(
        {"kyc_status": domain.DEFAULT_KYC_STATUS}
    )
    existing_clients = clients.read()
    key_lookups = {
        "cliente_id": key_flags(existing_clients, "cliente_id", "id_stored"),
        "rut": key_flags(existing_clients, "rut", "rut_stored"),
    }
    flagged_requests = materialize(
        lookup(client_requests, key_lookups, _REQUEST_KEY).withColumn(
            "invalid", violates_any(CLIENT_RULES)
        )
    )
    eligible_requests = flagged_requests.filter(
        "NOT invalid AND id_stored IS NULL AND rut_stored IS NULL"
    )
    accepted_requests = resolve_key_conflicts(
        eligible_requests, "solicitud_id", ["cliente_id", "rut"]
    )
    accepted_ids = accepted_requests.selectExpr(
        "cliente_id", "solicitud_id AS inserted_by"
    )
    outcome_expr = F.expr("""
        CASE
            WHEN invalid THEN 'INVALIDA'
            WHEN id_stored OR inserted_by < solicitud_id THEN 'ID_EXISTENTE'
            WHEN inserted_by = solicitud_id THEN 'INSERTADA'
            ELSE 'RUT_EXISTENTE'
        END
    """)
    outcomes = lookup(
        flagged_requests, {"cliente_id": accepted_ids}, _REQUEST_KEY
    ).withColumn("resultado", outcome_expr)
    clients.append(
        _select_inserted_rows(outcomes, "fecha_registro").select(*schemas.CLIENTS.names)
    )
    return outcomes.select(
        "solicitud_id", "cliente_id", "rut", "kyc_status", "resultado"
    )


def load_accounts(
    requests: DataFrame, accounts: AppendOnlyTable, clients: DataFrame
) -> DataFrame:
    """Insert requested accounts for existing ``clients`` in request order and return the outcomes."""
    account_requests = extract_request_fields(requests, "cuenta").fillna(
        {"tipo_cuenta": domain.DEFAULT_ACCOUNT_TYPE, "saldo": domain.DEFAULT_BALANCE}
    )
    key_lookups = {
        "cliente_id": key_flags(clients, "cliente_id", "has_owner"),
        "cuenta_id": key_flags(accounts.read(), "cuenta_id", "id_stored"),
    }
    flagged_requests = materialize(
        lookup(account_requests, key_lookups, _REQUEST_KEY).withColumn(
            "invalid", violates_any(ACCOUNT_RULES)
        )
    )
    accepted_ids = (
        flagged_requests.filter("NOT invalid AND has_owner AND id_stored IS NULL")
        .groupBy("cuenta_id")
        .agg(F.min("solicitud_id").alias("inserted_by"))
    )
    outcome_expr = F.expr("""
        CASE
            WHEN invalid THEN 'INVALIDA'
            WHEN has_owner IS NULL THEN 'SIN_CLIENTE'
            WHEN inserted_by = solicitud_id THEN 'INSERTADA'
            ELSE 'ID_EXISTENTE'
        END
    """)
    outcomes = lookup(
        flagged_requests, {"cuenta_id": accepted_ids}, _REQUEST_KEY
    ).withColumn("resultado", outcome_expr)
    accounts.append(
        _select_inserted_rows(outcomes, "fecha_apertura").select(
            *schemas.ACCOUNTS.names
        )
    )
    return outcomes.select(
        "solicitud_id", "cuenta_id", "cliente_id", "tipo_cuenta", "saldo", "resultado"
    )


def _select_inserted_rows(outcomes: DataFrame, created_at_col: str) -> DataFrame:
    return outcomes.filter("resultado = 'INSERTADA'").withColumnRenamed(
        "recibido_en", created_at_col
    )
