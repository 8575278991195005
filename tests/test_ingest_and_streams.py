"""CSV delivery ingest, the readings table merge and the streaming jobs, on
small made-up files and readings."""

from __future__ import annotations

import os
import tempfile

from aerowatch import schemas
from aerowatch.functions.neuron import score_all_sets
from aerowatch.operators import health
from aerowatch.plans import readings_table
from aerowatch.session import STATE_STORE, fresh_folder
from aerowatch.sources import csv_files
from aerowatch.streaming import health as stream_health
from aerowatch.streaming import ingest as stream_ingest
from aerowatch.streaming.epochs import committed_epochs
from builders import T0, default_limits, readings

# Made-up delivery files: one plain, one labelled, with broken lines.
PLAIN = "\n".join([
    "id,timestamp,engine_id,reading_type,value",
    "1,2024-03-05 08:07:00,engine_1,voltage,320",
    "2,2024-3-5 8:7:0,engine_1,thrust_newton,110.5\r",
    "",
    "3,2024-03-05T08:07,engine_1,voltage,321",
    "4,2024-02-30 08:07:00,engine_1,voltage,321",
    "5,2024-03-05 08:07:60,engine_1,voltage,321",
    "x6,2024-03-05 08:07:00,engine_1,voltage,321",
    "7,2024-03-05 08:07:00,engine_1,voltage,n/a",
    "8,2024-03-05 08:07:00,engine_1,voltage,",
    "9,2024-03-05 08:07:00,engine_1,voltage,321,0",
    "10,2024-03-05 08:07:00, engine_1 ,voltage,-1.5",
])
LABELLED = "\n".join([
    "id,timestamp,engine_id,reading_type,value,failure",
    "11,2024-01-05 08:07:00,engine_2,voltage,320,1",
    "12,2024-01-05 08:07:00,engine_2,voltage,320",
    "13,2024-01-05 08:07:00,engine_2,voltage,320,",
    "14,2024-01-05 08:07:00,engine_2,voltage,320,2",
    "15,2024-01-05 08:07:00,engine_2,voltage,320,1,extra",
])
PLAIN_KINDS = ["header", "valid", "valid", "blank", "bad_timestamp", "bad_timestamp",
               "bad_timestamp", "bad_id", "bad_value", "bad_value", "field_count", "valid"]


def _landing(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    return folder


def test_lines_are_numbered_and_classified(spark):
    folder = _landing({"flt1_sensors.csv": PLAIN, "flt2_sensors_labelled.csv": LABELLED})
    lines = csv_files.read_delivery_lines(spark, folder)
    kinds = {(r["file_name"], r["line_no"]): r["kind"]
             for r in csv_files.classify_lines(lines).collect()}
    assert [kinds[("flt1_sensors.csv", i)] for i in range(1, 13)] == PLAIN_KINDS
    assert [kinds[("flt2_sensors_labelled.csv", i)] for i in range(1, 7)] == [
        "header", "valid", "valid", "valid", "bad_failure", "field_count"]


def test_ingest_types_valid_rows_and_quarantines_the_rest(spark):
    folder = _landing({"flt1_sensors.csv": PLAIN, "flt2_sensors_labelled.csv": LABELLED})
    valid, bad = csv_files.ingest_lines(csv_files.read_delivery_lines(spark, folder), False)
    rows = {r["line_no"]: r for r in valid.collect()}
    assert sorted(rows) == [2, 3, 12]
    assert rows[3]["timestamp"].isoformat() == "2024-03-05T08:07:00" and rows[3]["value"] == 110.5
    assert rows[12]["engine_id"] == " engine_1 " and rows[12]["value"] == -1.5
    assert {r["line_no"]: r["reason"] for r in bad.collect()}[8] == "bad_id"
    labelled = csv_files.ingest_delivery_files(spark, folder, labelled=True).collect()
    assert sorted((r["id"], r["failure"]) for r in labelled) == [(11, 1), (12, None), (13, None)]


def test_merge_keeps_latest_copy_and_skips_finished_deliveries(spark):
    table = fresh_folder(spark, "test-table")
    first = readings(spark, [(1, 0, "engine_1", "voltage", 320.0, "a.csv", 1),
                             (2, 0, "engine_1", "voltage", 321.0, "a.csv", 1)])
    resend = readings(spark, [(1, 0, "engine_1", "voltage", 999.0, "b.csv", 90),
                              (2, 0, "engine_1", "voltage", 111.0, "b.csv", 0),
                              (3 + (1 << 20), 0, "engine_1", "voltage", 5.0, "b.csv", 1)])
    assert readings_table.current_readings(spark, table).count() == 0
    assert readings_table.add_delivery(first, table, "d1")
    assert readings_table.add_delivery(resend, table, "d/2")
    assert not readings_table.add_delivery(first, table, "d/2")
    got = {r["id"]: (r["value"], r["source_file"]) for r in readings_table.current_readings(spark, table).collect()}
    assert got == {1: (999.0, "b.csv"), 2: (321.0, "a.csv"), 3 + (1 << 20): (5.0, "b.csv")}


def test_a_delivery_cut_short_is_stored_again_without_repeating_rows(spark):
    table = fresh_folder(spark, "test-table")
    rows = readings(spark, [(k, 0, "engine_1", "voltage", 320.0 + k) for k in range(4)])
    # Made-up remains of a broken write: some of the rows and no completion marker.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows.where("id < 2").write.parquet(f"{table}/delivery=d1")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert readings_table.add_delivery(rows, table, "d1")
    snapshot = readings_table.current_readings(spark, table, fresh_folder(spark, "test-snapshot"))
    assert sorted(r["id"] for r in snapshot.collect()) == [0, 1, 2, 3]


def _write_batches(spark, batches) -> str:
    folder = fresh_folder(spark, "test-landing")
    for i, rows in enumerate(batches):
        readings(spark, rows).coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return folder


def test_streamed_status_and_alerts_equal_batch_results(spark):
    batches = [[(1, 0, "engine_1", "temperature_celsius", 45.0), (2, 0, "engine_2", "voltage", 320.0)],
               [(3, 5, "engine_1", "temperature_celsius", 95.0), (1, 0, "engine_1", "temperature_celsius", 45.0)],
               [(4, 9, "engine_2", "rotor_speed_rpm", 0.0), (5, 9, "engine_3", "voltage", float("nan"))]]
    landing = _write_batches(spark, batches)
    limits = default_limits(spark)
    status_out = fresh_folder(spark, "test-status")
    q = stream_health.start_fleet_status(stream_health.landing_stream(spark, f"{landing}/*"), limits,
                                         status_out, fresh_folder(spark, "test-ckpt"), since=T0,
                                         available_now=True)
    q.awaitTermination()
    streamed = {r["engine_id"]: (r["status"], r["channels_seen"]) for r in
                stream_health.read_latest(spark, status_out, stream_health.FLEET_STATUS_SCHEMA).collect()}
    all_rows = readings(spark, [r for b in batches for r in b])
    batch = {r["engine_id"]: (r["status"], r["channels_seen"])
             for r in health.fleet_health(all_rows, limits, None, T0).collect()}
    assert streamed == batch == {"engine_1": ("red", 1), "engine_2": ("red", 2)}

    ext_out = fresh_folder(spark, "test-extremes")
    q = stream_health.start_channel_extremes(stream_health.landing_stream(spark, f"{landing}/*"),
                                             ext_out, fresh_folder(spark, "test-ckpt"),
                                             available_now=True)
    q.awaitTermination()
    ext = {(r["engine_id"], r["reading_type"]): (r["n"], r["min_value"], r["max_value"]) for r in
           stream_health.read_latest(spark, ext_out, stream_health.EXTREMES_SCHEMA).collect()}
    assert ext[("engine_1", "temperature_celsius")] == (2, 45.0, 95.0)
    assert ("engine_3", "voltage") not in ext


def test_stream_restart_resumes_without_double_counting(spark):
    landing = fresh_folder(spark, "test-landing")
    ckpt, out = fresh_folder(spark, "test-ckpt"), fresh_folder(spark, "test-extremes")
    readings(spark, [(1, 0, "engine_1", "voltage", 320.0)]).write.parquet(f"{landing}/000")

    def run():
        stream = stream_health.landing_stream(spark, f"{landing}/*")
        stream_health.start_channel_extremes(stream, out, ckpt, available_now=True).awaitTermination()
        return {r["reading_type"]: r["n"] for r in
                stream_health.read_latest(spark, out, stream_health.EXTREMES_SCHEMA).collect()}

    assert run() == {"voltage": 1}
    readings(spark, [(1, 0, "engine_1", "voltage", 320.0, "b.csv", 50),
                     (2, 1, "engine_1", "voltage", 322.0)]).write.parquet(f"{landing}/001")
    assert run() == {"voltage": 2}


def test_the_first_arrival_of_an_id_counts(spark):
    # Made-up copies that disagree; the number at the end is the arrival in minutes.
    landing = _write_batches(spark, [
        [(1, 0, "engine_1", "voltage", 999.0, "b.csv", 9), (1, 0, "engine_1", "voltage", 320.0, "a.csv", 1),
         (2, 0, "engine_1", "voltage", 321.0, "b.csv", 9), (2, 0, "engine_1", "voltage", None, "a.csv", 1),
         (3, 0, "engine_2", "voltage", 5.0, "b.csv", 9), (3, 0, "engine_1", "voltage", 322.0, "a.csv", 1)]])
    ckpt, out = fresh_folder(spark, "test-ckpt"), fresh_folder(spark, "test-extremes")

    def run():
        stream = stream_health.landing_stream(spark, f"{landing}/*")
        stream_health.start_channel_extremes(stream, out, ckpt, available_now=True).awaitTermination()
        return sorted(tuple(r) for r in
                      stream_health.read_latest(spark, out, stream_health.EXTREMES_SCHEMA).collect())

    assert run() == [("engine_1", "voltage", 2, 320.0, 322.0)]
    readings(spark, [(1, 0, "engine_1", "voltage", 1.0, "c.csv", 20), (2, 0, "engine_1", "voltage", 2.0, "c.csv", 20),
                     (4, 0, "engine_2", "voltage", 7.0, "c.csv", 20)]).write.parquet(f"{landing}/001")
    assert run() == run() == [("engine_1", "voltage", 2, 320.0, 322.0), ("engine_2", "voltage", 1, 7.0, 7.0)]


def test_known_ids_are_kept_on_disk_and_not_copied_by_every_micro_batch(spark):
    landing, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    readings(spark, [(1, 0, "engine_1", "voltage", 320.0)]).write.parquet(f"{landing}/0")
    store = spark.conf.get(STATE_STORE, None)
    stream_health.start_channel_extremes(stream_health.landing_stream(spark, f"{landing}/*"), fresh_folder(spark, "test-out"),
                                         ckpt, available_now=True).awaitTermination()
    kinds = {os.path.splitext(name)[1] for _, _, names in os.walk(f"{ckpt}/state") for name in names}
    assert ".changelog" in kinds and ".delta" not in kinds
    assert spark.conf.get(STATE_STORE, None) == store


def test_csv_stream_processes_each_file_once(spark):
    landing = _landing({"flt1_sensors.csv": PLAIN})
    out, bad, ckpt = (fresh_folder(spark, "test-out"), fresh_folder(spark, "test-bad"),
                      fresh_folder(spark, "test-ckpt"))
    for _ in range(2):
        stream_ingest.start_csv_ingest(spark, landing, out, bad, ckpt,
                                       available_now=True).awaitTermination()
    rows = stream_health.read_appended(spark, out, stream_ingest.VALID_SCHEMA).collect()
    assert sorted(r["line_no"] for r in rows) == [2, 3, 12]


def test_a_backlog_of_small_files_takes_one_micro_batch(spark):
    landing = _landing({f"flt{k}_sensors.csv": PLAIN for k in range(20)})
    out = fresh_folder(spark, "test-out")
    stream_ingest.start_csv_ingest(spark, landing, out, fresh_folder(spark, "test-bad"),
                                   fresh_folder(spark, "test-ckpt"), available_now=True).awaitTermination()
    assert list(committed_epochs(spark, out)) == [0]
    assert stream_health.read_appended(spark, out, stream_ingest.VALID_SCHEMA).count() == 60


def test_schemas_parse(spark):
    for ddl in (schemas.READINGS, schemas.LABELLED_READINGS, schemas.PARSED_LABELLED):
        assert spark.createDataFrame([], ddl).columns


def test_only_one_trailing_carriage_return_is_stripped(spark):
    # Made-up lines with carriage returns in places where they do not belong.
    lines = ["header", "1,2024-03-05 08:07:00,e,voltage,1\r", "1,2024-03-05 08:07:00,e,voltage,1\r\r", "\r\r",
             "1\r,2024-03-05 08:07:00,e,voltage,1", "1,2024-03-05 08:07:00\r,e,voltage,1"]
    rows = spark.createDataFrame([("f.csv", i, x) for i, x in enumerate(lines, 1)],
                                 "file_name string, line_no long, line string")
    kinds = {r["line_no"]: r["kind"] for r in csv_files.classify_lines(rows).collect()}
    assert kinds == {1: "header", 2: "valid", 3: "bad_value", 4: "field_count", 5: "bad_id", 6: "bad_timestamp"}


def test_file_names_are_taken_as_they_are(spark):
    folder = _landing({"flt 1+a%.csv": PLAIN})
    lines = csv_files.read_delivery_lines(spark, folder)
    assert {r["file_name"] for r in lines.collect()} == {"flt 1+a%.csv"}
    out, bad = fresh_folder(spark, "test-names"), fresh_folder(spark, "test-names-bad")
    stream_ingest.start_csv_ingest(spark, folder, out, bad, fresh_folder(spark, "test-ckpt"),
                                   available_now=True).awaitTermination()
    assert stream_health.read_appended(spark, out, stream_ingest.VALID_SCHEMA).count() == 3


def test_every_vector_meets_every_weight_set(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "vector_id long, inputs array<double>")
    sets = spark.createDataFrame([(f"w{k}", [1.0, float(k)], 0.5) for k in range(1001)],
                                 "weight_set string, weights array<double>, bias double")
    rows = score_all_sets(vectors, "inputs", sets).collect()
    assert len(rows) == 2002
    assert {r["weight_set"]: r["score"] for r in rows if r["vector_id"] == 1} == {
        f"w{k}": 1.5 + 2 * k for k in range(1001)}


def test_spark_csv_reader_keeps_bad_lines_and_pads_short_rows(spark):
    folder = _landing({"flt1_sensors.csv": PLAIN})
    rows = {r["id"]: r for r in csv_files.read_csv_readings(spark, folder).collect() if r["id"]}
    assert rows[2]["timestamp"].isoformat() == "2024-03-05T08:07:00" and rows[2]["value"] == 110.5
    assert rows[7]["value"] is None and rows[7]["bad_line"].endswith("n/a")
    labelled_folder = _landing({"flt2_sensors_labelled.csv": LABELLED})
    labels = {r["id"]: r["failure"] for r in
              csv_files.read_csv_readings(spark, labelled_folder, labelled=True).collect()}
    assert labels[11] == 1 and labels[12] is None


def test_windowed_status_drops_readings_behind_the_watermark(spark):
    on_time = [(1, 0, "engine_1", "temperature_celsius", 45.0),
               (2, 10, "engine_1", "temperature_celsius", 46.0)]
    later = [(3, 300, "engine_1", "temperature_celsius", 45.0)]
    # Made-up reading for hour 0 that arrives five hours after it was taken.
    too_late = [(4, 30, "engine_1", "temperature_celsius", 200.0, "flt1_sensors.csv", 300)]
    landing = _write_batches(spark, [on_time, later, too_late])
    out = fresh_folder(spark, "test-hourly")
    q = stream_health.start_windowed_status(stream_health.landing_stream(spark, f"{landing}/*"),
                                            default_limits(spark), out,
                                            fresh_folder(spark, "test-ckpt"), available_now=True)
    q.awaitTermination()
    hours = {r["hour"].hour: r["status"] for r in
             stream_health.read_windowed_status(spark, out).collect()}
    assert hours == {T0.hour: "green", T0.hour + 5: "green"}


def test_merged_table_does_not_depend_on_batches(spark):
    rows = [(i % 7 + (i % 3) * (1 << 20), i, f"engine_{i % 4}", "voltage", float(300 + i),
             f"f{i}.csv", 10 + (i * 37) % 90) for i in range(40)]
    all_rows = readings(spark, rows)
    one = fresh_folder(spark, "test-one")
    readings_table.add_delivery(all_rows, one, "all")
    three = fresh_folder(spark, "test-three")
    for k in range(3):
        readings_table.add_delivery(readings(spark, rows[k::3]), three, f"part-{k}")

    def content(table):
        return sorted(tuple(r) for r in readings_table.current_readings(spark, table).collect())

    assert content(one) == content(three)
    assert len(content(one)) == len({r[0] for r in rows})


def test_streamed_status_never_improves(spark):
    from aerowatch.streaming.epochs import committed_epochs

    batches = [[(1, 0, "engine_1", "voltage", 330.0), (2, 0, "engine_2", "rotor_speed_rpm", 3000.0)],
               [(3, 1, "engine_1", "voltage", 318.0), (4, 1, "engine_2", "rotor_speed_rpm", 8200.0)],
               [(5, 2, "engine_1", "voltage", 350.0), (6, 2, "engine_2", "rotor_speed_rpm", 5000.0)]]
    landing = _write_batches(spark, batches)
    out = fresh_folder(spark, "test-status")
    stream_health.start_fleet_status(stream_health.landing_stream(spark, f"{landing}/*"),
                                     default_limits(spark), out, fresh_folder(spark, "test-ckpt"),
                                     since=T0, available_now=True).awaitTermination()
    rank = {"green": 0, "yellow": 1, "red": 2}
    epochs = committed_epochs(spark, out)
    assert len(epochs) == 3
    history = [{r["engine_id"]: rank[r["status"]] for r in
                spark.read.schema(stream_health.FLEET_STATUS_SCHEMA).parquet(epochs[e]).collect()}
               for e in sorted(epochs)]
    for before, after in zip(history, history[1:]):
        assert all(after[k] >= v for k, v in before.items())
    assert history[-1] == {"engine_1": 2, "engine_2": 1}


def test_line_numbers_survive_files_split_into_many_blocks(spark):
    # Made-up file of 500 numbered lines, read with 64-byte splits.
    text = "\n".join(f"line {i:04d} " + "x" * (i % 7) for i in range(1, 501))
    folder = _landing({"big_sensors.csv": text, "small_sensors.csv": "a\nb\nc"})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        lines = csv_files.read_delivery_lines(spark, folder)
        rows = lines.collect()
        partitions = lines.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"] == "big_sensors.csv")
    assert partitions > 10
    assert big == [(i, f"line {i:04d} " + "x" * (i % 7)) for i in range(1, 501)]
    small = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"] == "small_sensors.csv")
    assert small == [(1, "a"), (2, "b"), (3, "c")]
