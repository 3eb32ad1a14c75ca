"""The analytical jobs. Each public job takes ``(spark, folder, ...)`` where ``folder``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.

* ``placements``       - parsing the placement export, ingest, window slices, quality checks
* ``window_report``    - one time window: most placed, colour ranking, sessions, percentiles
* ``users``            - per-user gaps, sessions, cadence and spot rules, profiles, cohorts
* ``canvas``           - per-cell images, heat maps, phases, colour regions, estimates
* ``flights``          - cleaning the flight extract and airport, carrier and route rates
* ``flight_sequences`` - each aircraft's sequence of legs: propagation, sources, chains
* ``flight_network``   - route-network components and delay-influence scores
* ``flight_models``    - delay models trained on earlier legs
* ``flight_times``     - UTC instants of local clock times, weather-delay attribution
"""
