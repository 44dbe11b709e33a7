"""Reports and audiences for the teams that use the customer profile.

Every public function is an entry point that takes a SparkSession and the input directory.
"""
