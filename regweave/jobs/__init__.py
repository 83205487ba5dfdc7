"""Named jobs of the form job(spark, root) over a folder of input tables, with reference SQL beside them."""
