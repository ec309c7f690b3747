"""Ready-to-run jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the input tables described in `ludomart.sources.inputs`. Jobs that write output
also take a `target` directory. If it is omitted, they write to a new directory in the shared
scratch space, so they can be run without touching a real warehouse.
"""
