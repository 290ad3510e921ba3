"""Delivered-file readers on small files written here, odd rows included."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tabwright.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_listings_csv_types_and_quarantine(spark, tmp_path):
    header = ("listing_id,name,host_id,host_name,neighbourhood_group,neighbourhood,latitude,"
              "longitude,room_type,price,minimum_nights,number_of_reviews,last_review,"
              "reviews_per_month,availability_365,scraped_at\n")
    # Invented listings, made up for the test; the third is shifted by a comma in its name.
    body = ('1,"Cozy, view",7,Ann,Harbor,Docks,40.1,-73.9,Entire home/apt, 120.00,2,,2024-01-05,,365,'
            '2024-02-01T10:00:00\n'
            '2,Flat,8,,Old Town,Core,40.2,-73.8,Private room,$99,1,3,bad,0.5,10,2024-02-01T11:00:00\n'
            '3,Big,9,Bo,Riverbend,Harbor,40.3,-73.7,Shared room,n/a,x,1,,,0,2024-02-02T09:30:00\n'
            '4,Loft,9,Bo,Eastfield,East,40.4,-73.6,Shared room,85,1,1,,,0,2024-02-02T09:30:00\n')
    src = str(tmp_path / "in" / "listings.csv")
    _write(src, header + body)
    out, bad = str(tmp_path / "ok"), str(tmp_path / "bad")
    counts = files.ingest_listings_csv(spark, src, out, bad)
    assert counts == {"input": 4, "accepted": 2, "quarantined": 2}
    rows = {r["listing_id"]: r for r in spark.read.parquet(out).collect()}
    assert rows[1]["name"] == "Cozy, view" and rows[1]["price"] == 120
    assert rows[1]["number_of_reviews"] is None and rows[1]["last_review"] == dt.date(2024, 1, 5)
    assert rows[4]["scraped_at"] == dt.datetime(2024, 2, 2, 9, 30)


def test_quiz_tsv_quarantines_invalid_codes(spark, tmp_path):
    items = [f"{t}{i}" for t in ("EXT", "EST", "AGR", "CSN", "OPN") for i in range(1, 11)]
    header = "\t".join(["respondent_id", "dateload", "country"] + items) + "\n"
    # Invented answers, made up for the test; the second and third rows carry invalid codes.
    good = "\t".join(["1", "2024-01-01 00:00:00", "NONE"] + ["3"] * 49 + ["0"]) + "\n"
    bad = "\t".join(["2", "2024-01-01 00:00:00", "GB"] + ["6"] + ["1"] * 49) + "\n"
    text = "\t".join(["3", "2024-01-01 00:00:00", "US"] + ["x"] + ["1"] * 49) + "\n"
    src = str(tmp_path / "quiz.tsv")
    _write(src, header + good + bad + text)
    kept = files.ingest_quiz_tsv(spark, src, str(tmp_path / "kept"), str(tmp_path / "q")).collect()
    assert [(r["respondent_id"], r["country"], r["answered"], r["skipped"]) for r in kept] == [(1, None, 49, 1)]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2


def test_recipes_json_missing_fields(spark, tmp_path):
    src = str(tmp_path / "r.json")
    # Invented recipes, made up for the test.
    _write(src, '{"recipe_id": 1, "name": "Soup", "ingredients": ["1 cup"], "method": ["a", "b"]}\n'
                '{"recipe_id": 2, "name": "Tea", "description": "  ", "method": []}\n')
    got = sorted(tuple(r) for r in files.recipe_list_sizes(files.read_recipes_json(spark, src)).collect())
    assert got == [(1, "Soup", None, 1, 2, False), (2, "Tea", None, None, 0, False)]


def test_csv_folder_catalog_keeps_leading_zeros_and_shares_views(spark, tmp_path):
    folder = str(tmp_path / "cat")
    # Invented codes, made up for the test.
    _write(os.path.join(folder, "rooms.csv"), "room_code,subject_code\n007,012\n10,0\n,9\n")
    _write(os.path.join(folder, "notes.csv"), "a,b\n1,2\n")
    _write(os.path.join(folder, "skip.txt"), "not a table\n")
    tables = files.load_csv_folder(spark, folder, shared=True)
    assert sorted(tables) == ["notes", "rooms"]
    other = spark.newSession()
    assert [r[0] for r in other.sql("SELECT room_code FROM global_temp.rooms").collect()] == ["007", "10", None]
    summary = {r["table_name"]: tuple(r)[1:] for r in files.catalog_summary(spark, tables).collect()}
    assert summary == {"notes": (1, 2, None), "rooms": (3, 2, 2)}


def test_delivered_text_is_unchanged(spark, tmp_path):
    # Made-up names with what CSV readers like to trim or mistake for NULL.
    names = ["", " a ", "\t", None, "a,\"b\"", "two\nlines", "x "]
    rows = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "listing_id long, name string, last string")
    rows = rows.select("listing_id", "name", *[F.lit(None).cast("string").alias(c) for c in files.LISTINGS_CSV_SCHEMA.names[2:]])
    rows.write.options(**files.FOR_DELIVERY).csv(f"{tmp_path}/listings")
    got = files.read_listings_csv(spark, f"{tmp_path}/listings").select("listing_id", "name", "host_name").collect()
    assert sorted(map(tuple, got)) == [(i, n, None) for i, n in enumerate(names)]
