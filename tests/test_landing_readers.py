"""Landing-zone readers on small files written here."""

import os

import pytest

from tiffin.schemas import ORDER_COLUMNS
from tiffin.sources.landing import read_review_export, wrong_headers
from tiffin.sources.warehouse import Warehouse

# Made-up review export: commas, doubled quotes, line breaks, padding, empty and missing values.
EXPORT = (
    'review_id,order_id,review_text,liked\n'
    '1,10,"  Said ""wow"", then left ",Yes\n'
    '2,,"two\nlines, and ""quotes""\nhere",0\n'
    '3,30,"",maybe\n'
    '4,40,,\n'
    '5,50,plain text, TRUE \n'
)
EXPECTED = [
    (1, 10, '  Said "wow", then left ', "Yes"),
    (2, None, 'two\nlines, and "quotes"\nhere', "0"),
    (3, 30, "", "maybe"),
    (4, 40, None, None),
    (5, 50, "plain text", " TRUE "),
]


def _write(folder, text):
    path = os.path.join(folder, "reviews.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("parallel", [False, True])
def test_review_export_reads_quoted_text(spark, tmp_path, parallel):
    path = _write(str(tmp_path), EXPORT)
    stage = Warehouse.fresh(spark, "reviews").stage if parallel else None
    rows = sorted(tuple(r) for r in read_review_export(spark, path, stage).collect())
    assert rows == EXPECTED


def test_review_export_with_wrong_header_fails(spark, tmp_path):
    path = _write(str(tmp_path), "order_id,review_id,review_text,liked\n1,2,x,Yes\n")
    with pytest.raises(Exception):
        read_review_export(spark, path, Warehouse.fresh(spark, "bad").stage).collect()
    with pytest.raises(Exception):
        read_review_export(spark, path).collect()


ORDER_HEADER = ("order_id,distance_km,weather,traffic_level,time_of_day,vehicle_type,prep_time_min,"
                "courier_experience_yrs,delivery_time_min,restaurant_id,order_ts")


def _land_orders(root, name, header, body):
    folder = os.path.join(root, "landing", "orders")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n" + body)


def test_order_folder_reads_csv_only_and_keeps_paths(spark, tmp_path):
    from tiffin.sources.landing import read_order_folder
    root = str(tmp_path)
    # Made-up order rows; the second file name holds a space.
    _land_orders(root, "orders_a.csv", ORDER_HEADER, "1,2.5,Clear,Low,Morning,Bike,10,1.0,20,7,2024-01-05 08:00:00\n")
    _land_orders(root, "orders_a (1).csv", ORDER_HEADER, '2,3.0,,High,Night,Car,12,,30,,""\n')
    _land_orders(root, "notes.txt", "not a csv", "")
    rows = sorted((r["order_id"], r["landing_file"], r["weather"], r["order_ts"])
                  for r in read_order_folder(spark, root, "landing/orders").collect())
    assert rows == [(1, "landing/orders/orders_a.csv", "Clear", "2024-01-05 08:00:00"),
                    (2, "landing/orders/orders_a (1).csv", None, "")]


def test_order_file_with_reordered_header_fails(spark, tmp_path):
    from tiffin.sources.landing import read_order_files
    root = str(tmp_path)
    swapped = ORDER_HEADER.replace("order_id,distance_km", "distance_km,order_id")
    _land_orders(root, "orders_b.csv", swapped, "2.5,1,Clear,Low,Morning,Bike,10,1.0,20,7,2024-01-05 08:00:00\n")
    with pytest.raises(Exception):
        read_order_files(spark, root, ["landing/orders/orders_b.csv"]).collect()


def test_wrong_headers_are_told_by_name_and_order(spark, tmp_path):
    good = ",".join(ORDER_COLUMNS)
    swapped = ",".join([ORDER_COLUMNS[1], ORDER_COLUMNS[0], *ORDER_COLUMNS[2:]])
    files = {"good.csv": good + "\n1,2\n", "dos.csv": good + "\r\n", "blank first.csv": "\n" + good + "\n", "empty.csv": "",
             "quoted.csv": ",".join(f'"{c}"' for c in ORDER_COLUMNS), "swapped.csv": swapped + "\n" + good + "\n",
             "short.csv": good.rpartition(",")[0], "case.csv": good.replace("weather", "Weather"),
             "extra.csv": good + ",tip,\n", "log.txt": "no header"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    got = {r[0]: tuple(r)[1:] for r in wrong_headers(spark, str(tmp_path), [""]).collect()}
    assert got == {"swapped.csv": ([], []), "short.csv": (["order_ts"], []), "case.csv": (["weather"], ["Weather"]),
                   "extra.csv": ([], ["tip", ""])}
