"""Tests for the corpus CLI, using a synthetic chat turn."""

import pandas as pd

from hazardlake.llm.__main__ import main
from tests.support import values


def test_job_reads_input_table_and_writes_output(spark, tmp_path):
    turn = {"conv_id": [1], "turn": [0], "role": ["user"], "text": ["hi"]}
    pd.DataFrame(turn).to_parquet(tmp_path / "conversations.parquet")
    output_dir = str(tmp_path / "result")
    main(
        [
            "formatted_conversations",
            "--source-dir",
            str(tmp_path),
            "--output-dir",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "text") == [
        "<|im_start|>user\nhi<|im_end|>\n"
    ]
