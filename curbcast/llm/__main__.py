"""Run one corpus operator on Parquet files: `python -m curbcast.llm OPERATOR INPUT OUTPUT`."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from curbcast.llm.decontamination import drop_contaminated
from curbcast.llm.language_model import score_documents
from curbcast.llm.near_duplicates import drop_near_duplicates
from curbcast.llm.packing import assemble_sequences, pack_documents
from curbcast.llm.pii import fit_span_model_from_corpus, redact_pii
from curbcast.llm.quality_classifier import fit_quality_model, score_quality
from curbcast.llm.quality_rules import drop_low_quality
from curbcast.llm.repeated_passages import remove_repeated_passages
from curbcast.llm.sharding import write_shards
from curbcast.llm.tool_calls import build_transcripts
from curbcast.session import build_session
from curbcast.sources import files

# Operator name -> (function, CLI option that supplies its second input, if any).
OPERATORS = {
    "filter": (drop_low_quality, None),
    "dedup": (drop_near_duplicates, None),
    "dedup-passages": (remove_repeated_passages, None),
    "decontaminate": (drop_contaminated, "benchmark"),
    "redact": (lambda docs: redact_pii(docs, fit_span_model_from_corpus(docs)), None),
    "classify": (
        lambda docs, labels: score_quality(docs, fit_quality_model(docs, labels)),
        "labels",
    ),
    "score": (score_documents, None),
    "pack": (lambda docs: assemble_sequences(pack_documents(docs)), None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply an operator with its default settings, and write its result to a new folder."""
    parser = ArgumentParser(prog="python -m curbcast.llm", description=main.__doc__)
    parser.add_argument("operator", choices=[*OPERATORS, "shard", "chats"])
    parser.add_argument("input", help="documents, or conversations for chats")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--benchmark", help="the items to look for, for decontaminate")
    parser.add_argument("--labels", help="doc_id and quality, for classify")
    parser.add_argument(
        "--tools", help="a JSON file with each tool's schema, for chats"
    )
    parser.add_argument(
        "--shards", type=int, default=16, help="for shard (%(default)s)"
    )
    args = parser.parse_args(argv)
    operator, required_option = OPERATORS.get(args.operator, (None, None))
    if required_option and not getattr(args, required_option):
        parser.error(f"{args.operator} needs --{required_option}")

    spark = build_session(args.master)
    input_df = spark.read.parquet(args.input)
    if args.operator == "shard":
        write_shards(input_df, args.output, args.shards)
    elif args.operator == "chats":
        tool_schemas = (
            json.loads(files.read_text(spark, args.tools)) if args.tools else {}
        )
        build_transcripts(input_df, tool_schemas).write.parquet(args.output)
    else:
        extra_inputs = (
            [spark.read.parquet(getattr(args, required_option))]
            if required_option
            else []
        )
        operator(input_df, *extra_inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
