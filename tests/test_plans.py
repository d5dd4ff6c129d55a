from fleetlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_heartbeats_prune_payload(spark, data_root):
    plan = _plan(jobs.alive_vehicles(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<key:binary,timestamp:timestamp>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_python_in_ordered_jobs(spark, data_root):
    for job in (jobs.trips, jobs.state_transitions, jobs.connection_outages, jobs.telemetry_decode,
                jobs.lost_vehicles, jobs.vehicle_latest_state):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "EvalPython" not in plan, job.__name__


def test_archive_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.vehicle_utilization_daily(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(vin), IsNotNull(device_ts), IsNotNull(state)]" in plan


def test_ordered_jobs_read_each_input_once_per_stage(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.trips, jobs.idle_periods, jobs.vehicle_sessions, jobs.lost_vehicle_last_position):
        plan = _plan(job(spark, d))
        assert plan.count("FileScan parquet") + plan.count("Scan ExistingRDD") <= 6, job.__name__
        assert plan.count("Exchange") <= 16, job.__name__


def test_trips_read_the_archive_without_a_checkpoint(spark, data_root):
    for job in (jobs.trips, jobs.trip_od_matrix, jobs.trip_stats_per_fleet_day):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "Scan ExistingRDD" not in plan and "telemetry_archive" in plan, job.__name__


def test_validation_does_not_repeat_the_parse(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = jobs.landed_telemetry(spark, d)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_stream_side_decode_parses_once(spark, data_root):
    from fleetlens.streaming.latest_state import state_updates

    env = spark.read.parquet(f"{data_root}/sf0.001/vehicle_envelopes.parquet")
    plan = state_updates(env)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_silent_minutes_are_filled_in_after_every_join(spark, data_root):
    """Joins that hold a row per minute look small to the planner, which then copies them to every task."""
    plan = jobs.vehicle_timeline_minutely(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2
    assert plan.rindex("Generate explode") < plan.index("Join ")


def test_sliding_windows_hold_no_row_per_vehicle_and_window(spark, data_root):
    """Vehicles are told apart before they are spread over the windows that they count in."""
    plan = jobs.alive_vehicles_sliding(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert above.count("Aggregate [") == 1 and "Aggregate [_s" in above


def test_compaction_sorts_no_payloads(spark, data_root):
    plan = _plan(jobs.envelope_compaction(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "Sort [" not in plan
