"""probestats: Spark jobs for Internet measurement results.

The library turns ping, DNS and traceroute results reported by fleets of
network probes into typed DataFrames and answers questions about them:
packet loss per origin, probe or prefix, failure flags, activity profiles,
IPv4/IPv6 population studies, time between results, DNS message decoding,
geolocation, broadband loss per ISP and upkeep of a date-partitioned archive.

Layout:

* ``sources``   -- declared schemas, table readers, JSON-lines parsing, sinks
* ``functions`` -- Column expressions (loss, addresses, time, keys, DNS names)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- named jobs of (spark, data_dir) that read tables and
                   compose operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
