"""Operators run where Python workers can't import the package."""

import os
import subprocess
import sys

import matchframe

SCRIPT = """
import os, sys
sys.path.append(sys.argv[1])  # for this process alone, not for the workers
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(rows):
    import importlib.util
    return [importlib.util.find_spec("matchframe") is not None]
assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [False]

from matchframe.llm import main_text, order_minhash, spelling, surrogates, token_alignment
docs = spark.createDataFrame([(1, "Mr Jo Smith wrote to jo@x.org. " + "planted " * 9)], "doc_id long, text string")
assert "Smith" not in surrogates.replace_personal_data(docs, "k").first().text
assert spelling.spelling_groups(docs).count() == 1
assert len(docs.select(order_minhash.fingerprint(F.col("text"))).first()[0]) > 9
paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
assert token_alignment.align_tokens(docs, *paths).first().n_a > 9
page = "<html><body><nav>Home</nav><article><p>" + "A long sentence, with words. " * 9 + "</p></article></body></html>"
pages = spark.createDataFrame([(i, "u", page) for i in range(9)], "page_id long, url string, html string")
assert main_text.main_text(pages).count() == 9
"""


def test_workers_need_no_copy_of_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(matchframe.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, root, str(tmp_path / "shared")], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600, check=False)
    assert run.returncode == 0, run.stderr[-3000:]
