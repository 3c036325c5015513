"""Streams that stop half-way, or see lines again in a later file, end like a run over all rows at once."""

from collections import Counter

import pytest

from relform.plans import encounters, sales
from relform.sources.tables import read_table
from relform.streaming import incremental

STREAMS = {
    "items": ("invoice_rows", incremental.stream_sales_items, incremental.read_sales_items, sales.sales_invoice_items),
    "customers": ("invoice_rows", incremental.stream_sales_customers, incremental.read_sales_customers, sales.sales_customers),
    "patients": ("icu_rows", incremental.stream_icu_patients, incremental.read_icu_patients, encounters.enc_patients),
}


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name", STREAMS)
def test_stop_and_repeated_lines(spark, data_root, tmp_path, monkeypatch, name):
    data_dir = f"{data_root}/sf0.001"
    table, start, read, whole = STREAMS[name]
    raw = read_table(spark, data_dir, table)
    third = raw.agg({"src_line": "max"}).first()[0] // 3
    source, sink, progress = (str(tmp_path / part) for part in ("in", "sink", "progress"))

    def deliver(low, high):
        raw.where(f"src_line > {low} and src_line <= {high}").coalesce(1).write.mode("append").parquet(source)

    deliver(0, third)
    start(spark, source, sink, progress).awaitTermination()
    # The next file repeats half of the lines already seen, and its batch stops after the first table it writes.
    deliver(third // 2, 2 * third)
    write = incremental._write_batch

    def stop(df, path, batch_id):
        write(df, path, batch_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        start(spark, source, sink, progress).awaitTermination()
    monkeypatch.setattr(incremental, "_write_batch", write)
    deliver(third, 4 * third)
    start(spark, source, sink, progress).awaitTermination()
    assert rows(read(spark, sink)) == rows(whole(spark, data_dir))
