"""admill: Spark jobs for advertising data pipelines.

The package exports partner commission feeds that skip orders already sent,
ingests zipped vendor action files into partitioned tables (in batch or as a
stream), backfills history, promotes staging data into main tables and runs
data-quality check suites per advertising channel.

Layout:
  functions/  column expressions (dates, paths, numbers, CSV text)
  sources/    readers: tables, drop folders, zip archives, check suites
  operators/  DataFrame-to-DataFrame transforms
  sinks/      writers: snapshots, partner files, partitioned tables
  plans/      multi-step jobs composed from the above
  streaming/  Structured Streaming versions of the incremental jobs
  jobs/       ready-made runs over a folder of input tables
"""
