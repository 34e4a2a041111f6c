"""Text file formats: bracketed line files and extracted on-time CSV files, read back exactly.

The CSV lines below are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flightlens.schema import FLIGHT_FIELDS, RAW_FIELDS
from flightlens.sources.flight_lines import flights_from_line_files, parse_flight_lines
from flightlens.sources.ontime import drop_headers, flights_from_extract_files, read_ontime_csv
from flightlens.sources.text_formats import write_flight_lines
from flightlens.streaming.sources import from_kafka_records, to_kafka_records


def nine(df):
    return Counter(tuple(r) for r in df.select(*FLIGHT_FIELDS).collect())


def test_line_files_round_trip(spark, odd_dir, tmp_path):
    parsed = parse_flight_lines(spark.read.parquet(f"{odd_dir}/flight_lines.parquet"))
    folder = str(tmp_path / "lines")
    write_flight_lines(parsed, folder)
    back = flights_from_line_files(spark, folder)
    assert nine(back) == nine(parsed)
    assert back.where(F.col("carrier").contains(" ")).count() == parsed.where(F.col("carrier").contains(" ")).count()


def test_line_files_keep_repeats_and_drop_bad_lines(spark, tmp_path):
    path = tmp_path / "day.txt"
    path.write_text(
        "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)\n"
        "(2,2008-03-04,MQ,101,ORD,CMI,0710,-2.0,-14.0)\n"
        "(,FlightDate,UniqueCarrier,,Dest,Origin,DepTime,,)\n"
        "(2,2008-03-04,AA)\n"
        "(4,2008-03-06,PA (1),202,LAX,ORD,1200,3.0,)\n"
    )
    back = flights_from_line_files(spark, str(path)).collect()
    assert len(back) == 3
    assert {r["carrier"] for r in back} == {"MQ", "PA (1)"}
    assert all(r["source_file"].endswith("day.txt") for r in back)


def csv_line(values):
    quoted = {"carrier", "origin_city", "dest_city", "tail_num"}
    out = []
    for name in RAW_FIELDS:
        v = values.get(name, "")
        out.append('"' + v.replace('"', '""') + '"' if name in quoted else v)
    return ",".join(out) + ","


def test_ontime_csv_is_quote_aware(spark, tmp_path):
    header = ",".join(f'"{n}"' for n in RAW_FIELDS).replace('"flight_date"', '"FlightDate"') + ","
    first = csv_line(
        {
            "day_of_week": "2",
            "flight_date": "2008-03-04",
            "carrier": "MQ",
            "flight_num": "101",
            "origin": "CMI",
            "origin_city": "Champaign/Urbana, IL",
            "dest": "ORD",
            "dest_city": 'Chicago "O\'Hare", IL',
            "dep_time": "0710",
            "dep_delay": "-2.00",
            "arr_delay": "-14.00",
        }
    )
    second = csv_line({"day_of_week": "4", "flight_date": "2008-03-06", "carrier": "PA (1)", "origin": "ORD", "dest": "LAX"})
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "ontime_2008_03.csv").write_text("\n".join([header, first, second]) + "\n")
    (tmp_path / "b" / "ontime_2008_04.csv").write_text("\n".join([header, first]) + "\n")
    folders = [str(tmp_path / "a"), str(tmp_path / "b")]
    raw = read_ontime_csv(spark, folders)
    assert raw.count() == 5, "both files, headers and repeats included"
    assert drop_headers(raw).count() == 3
    row = raw.where(F.col("carrier") == "MQ").first()
    assert row["origin_city"] == "Champaign/Urbana, IL"
    assert row["dest_city"] == 'Chicago "O\'Hare", IL'
    assert (row["origin"], row["dest"], row["arr_delay"]) == ("CMI", "ORD", "-14.00")
    cleaned = flights_from_extract_files(spark, folders).collect()
    assert sorted(r["carrier"] for r in cleaned) == ["MQ", "MQ", "PA (1)"]
    assert {r["arr_delay"] for r in cleaned} == {-14.0, None}


def test_kafka_records_round_trip(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/flight_lines.parquet")
    records = to_kafka_records(messages)
    # Kafka stores key and value as bytes and adds the topic and a timestamp per record.
    stored = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("flights").alias("topic"),
        F.current_timestamp().alias("timestamp"),
    )
    back = from_kafka_records(stored).select("msg_id", "value")
    assert back.exceptAll(messages.select("msg_id", "value")).count() == 0
    assert messages.select("msg_id", "value").exceptAll(back).count() == 0
