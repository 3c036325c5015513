"""Country periods and rebuilt sales lines equal those of a plain walk through the lines."""

import pytest

from relform.plans import sales, sales_history
from relform.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(spark, data_root, request):
    data_dir = f"{data_root}/{request.param}"
    kept = sales.kept_lines(sales.typed_lines(read_table(spark, data_dir, "invoice_rows")))
    return data_dir, kept, sorted(kept.collect(), key=lambda r: r["src_line"])


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_country_periods(data, block):
    periods = {}
    for line in data[2]:
        if line["country"] is not None:
            own = periods.setdefault(line["customer_id"], [])
            if own and own[-1][0] == line["country"]:
                own[-1][2] += 1
            else:
                own.append([line["country"], line["src_line"], 1])
    expected = [(c, k + 1, country, first, own[k + 1][1] if k + 1 < len(own) else None, n)
                for c, own in periods.items() for k, (country, first, n) in enumerate(own)]
    got = sales_history.country_periods(data[1], block).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_round_trip(spark, data):
    data_dir, _, lines = data
    described = {r["stock_code"]: r["description"] for r in sales.sales_products(spark, data_dir).collect()}
    invoices, countries, expected = {}, {}, set()
    for line in lines:
        invoices.setdefault(line["invoice_no"], line)
        countries.setdefault(line["customer_id"], line["country"])
    for item, line in enumerate(lines, 1):
        invoice = invoices[line["invoice_no"]] if line["invoice_no"] is not None else None
        rebuilt = {"description": described.get(line["stock_code"]), "invoice_date": invoice and invoice["invoice_date"],
                   "customer_id": invoice and invoice["customer_id"], "country": invoice and countries[invoice["customer_id"]]}
        expected |= {(item, c, *(None if v is None else str(v) for v in (line[c], rebuilt[c])))
                     for c in rebuilt if line[c] != rebuilt[c]}
    got = list(map(tuple, sales_history.sales_round_trip_check(spark, data_dir).collect()))
    assert len(got) == len(set(got)) and set(got) == expected and expected
