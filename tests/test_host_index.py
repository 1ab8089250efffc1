"""The stored host index: what it keeps from the shuffle, and that later runs read it again."""

import random

from metacohort.operators import host

SCHEMA = "sample string, read_id string, seq1 string, seq2 string"


def made_up_dna(rng, n):
    return "".join(rng.choices("ACGT", k=n))


def flipped(seq):
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


def test_only_reads_like_the_host_reach_the_join(spark, tmp_path):
    rng = random.Random(4)
    genome = made_up_dna(rng, 30_000)
    genomes = spark.createDataFrame([("g", genome[:20_000].lower()), ("h", genome[20_000:] + "NNN"), ("none", None)], "id string, seq string")
    near = genome[5_000:5_031]  # a single k-mer of the host
    reads = [("s", f"host{k}", flipped(genome[k * 90 : k * 90 + 100]), made_up_dna(rng, 100)) for k in range(50)]
    reads += [("s", f"other{k}", made_up_dna(rng, 100), made_up_dna(rng, 100)) for k in range(500)]
    reads += [("s", "one", near + "N" * 20, ""), ("s", "none", None, None)]
    pairs = spark.createDataFrame(reads, SCHEMA)
    index = host.host_index(genomes, folder=str(tmp_path))
    passed = {r.read_id for r in host.possible_host_kmers(pairs, index).select("read_id").distinct().collect()}
    assert {f"host{k}" for k in range(50)} <= passed and len(passed) < 70 and "one" not in passed
    kept = {r.read_id for r in host.remove_host_reads(pairs, [genomes], folder=str(tmp_path)).collect()}
    assert kept == {f"other{k}" for k in range(500)} | {"one", "none"}


def test_an_index_is_built_once_for_the_same_sequences(spark, tmp_path):
    rng = random.Random(5)
    first, second = ([("g", made_up_dna(rng, 5_000))] for _ in range(2))
    build = lambda rows: host.host_index(spark.createDataFrame(rows, "id string, seq string"), folder=str(tmp_path))
    index = build(first)
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session; the files stay
    again = build(first)
    assert again.table == index.table and again.kmers().count() == 5_000 - 30
    assert build(second).table != index.table
    empty = host.host_index(spark.createDataFrame([], "id string, seq string"), folder=str(tmp_path))
    assert empty.kmers().count() == 0 and not empty.minimizer_filter().any()


def test_the_stored_table_joins_without_a_shuffle(spark, tmp_path):
    genomes = spark.createDataFrame([("g", made_up_dna(random.Random(6), 5_000))], "id string, seq string")
    index = host.host_index(genomes, folder=str(tmp_path))
    reads = spark.createDataFrame([("s", "r", "ACGT" * 20, "")], SCHEMA)
    joined = host.possible_host_kmers(reads, index).join(index.kmers().hint("merge"), "kmer", "left_semi")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    table_side = plan[plan.index("FileScan") - 400 : plan.index("FileScan")]
    assert plan.count("Exchange") == 1 and "Exchange" not in table_side.splitlines()[-2]
