"""Command-line entry points for the file-to-file jobs.

    python -m meshwork.cli multiply M_DIR N_DIR OUT_DIR [--tuples] [--single-file]
    python -m meshwork.cli components IN_DIR STAGING_DIR OUT_DIR [--rounds 5]
    spark-submit --py-files meshwork.zip meshwork/cli.py ...   (on a cluster)

``multiply`` reads ``i,j,v`` text files, fails on the first malformed line before writing, and
writes the product as sorted ``i , j<TAB>,v`` lines (or ``(i,j,v)`` lines with ``--tuples``).
``components`` reads ``id,n1,n2,...`` text files and writes ``component<TAB>,size`` lines in
label order: true components by default, or labels after ``--rounds`` propagation rounds.
Neither overwrites an existing output folder. The session's ``spark.checkpoint.dir`` must name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meshwork")
    sub = parser.add_subparsers(dest="job", required=True)
    mul = sub.add_parser("multiply", help="sparse product of two folders of i,j,v text files")
    mul.add_argument("m_path")
    mul.add_argument("n_path")
    mul.add_argument("out_path")
    mul.add_argument("--tuples", action="store_true", help="write unordered (i,j,v) lines")
    mul.add_argument("--single-file", action="store_true", help="write one sorted file (small results)")
    comp = sub.add_parser("components", help="component sizes of adjacency text files")
    comp.add_argument("in_path")
    comp.add_argument("staging_path")
    comp.add_argument("out_path")
    comp.add_argument("--rounds", type=int, default=None, help="propagation rounds (default: converge)")
    comp.add_argument("--max-rounds", type=int, default=100, help="round limit when converging")
    args = parser.parse_args(argv)

    from meshwork.session import build_session

    spark = build_session(app_name=f"meshwork-{args.job}")
    if args.job == "multiply":
        from meshwork.plans.matrix_jobs import multiply_files
        multiply_files(spark, args.m_path, args.n_path, args.out_path, args.tuples, args.single_file)
    else:
        from meshwork.plans.graph_jobs import component_report_files
        component_report_files(spark, args.in_path, args.out_path, args.rounds,
                               staging=args.staging_path, max_rounds=args.max_rounds)
    return 0


if __name__ == "__main__":
    sys.exit(main())
