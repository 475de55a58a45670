"""Tests that loads too large to broadcast stay correct and shuffle only potentially duplicate or invalid events."""

from unittest.mock import patch

from ledgerwatch import schemas
from ledgerwatch.operators import serving
from ledgerwatch.plans.lakehouse import serving_load
from ledgerwatch.sources import workspace
from tests.support import (
    account,
    assert_same_rows,
    client,
    event,
    messages,
    run_reference_sql,
    transaction,
    write_dataset,
)


def test_only_duplicate_or_invalid_events_are_joined_as_full_rows(
    spark, like_a_cluster, tmp_path, lake
):
    clean_events = [
        *(event(f"plain{n}") for n in range(50)),
        event("nobody", cliente_id=None, cuenta_id=None),
    ]
    duplicate_or_invalid_events = [
        event("stored", monto=7.0),
        event("twice", monto=1.0),
        event("twice", monto=2.0),
        event("mended", cuenta_id="unknown"),
        event("mended", monto=3.0),
        event("stranger", cliente_id="a1"),
        event("tiny", monto=0.001),
        event("timeless", timestamp="soon"),
        event("unsealed", hash_evento=None),
    ]
    folder = write_dataset(
        tmp_path / "data",
        transacciones_procesadas=[transaction("stored")],
        clientes=[client()],
        cuentas=[account()],
        mensajes=messages(*clean_events, *duplicate_or_invalid_events),
    )
    with patch.object(serving, "lookup", wraps=serving.lookup) as lookup_spy:
        loaded_df = serving_load(spark, folder, lake.root)
    assert lookup_spy.call_args.args[0].count() == len(duplicate_or_invalid_events)
    assert_same_rows(loaded_df, run_reference_sql(folder, "serving_load"))
    assert sorted(
        lake.table("carga_apartadas", schemas.UNLOADABLE)
        .read()
        .select("event_id", "motivos")
        .collect()
    ) == [
        ("mended", "CUENTA_DESCONOCIDA"),
        ("stranger", "CLIENTE_DESCONOCIDO"),
        ("timeless", "TIMESTAMP_ILEGIBLE"),
        ("tiny", "MONTO_FUERA_DE_RANGO"),
        ("unsealed", "SIN_HASH"),
    ]


def test_clean_events_are_staged_only_once(spark, like_a_cluster, tmp_path, lake):
    clean_events = [event(f"plain{n}") for n in range(50)]
    folder = write_dataset(
        tmp_path / "data",
        transacciones_procesadas=[transaction("stored")],
        clientes=[client()],
        cuentas=[account()],
        mensajes=messages(
            *clean_events, event("stored"), event("twice"), event("twice", monto=2.0)
        ),
    )
    with patch.object(workspace, "_staged_in", wraps=workspace._staged_in) as stage_spy:
        loaded_df = serving_load(spark, folder, lake.root)
    assert (
        sum(
            spark.read.parquet(call.args[0]).count() >= len(clean_events)
            for call in stage_spy.call_args_list
        )
        == 1
    )
    assert_same_rows(loaded_df, run_reference_sql(folder, "serving_load"))
