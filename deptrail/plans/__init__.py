"""End-to-end jobs: each public function of (spark, root) reads the landed
tables in folder `root` and returns one result DataFrame."""
