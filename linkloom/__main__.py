"""Command-line entry: ``spark-submit -m linkloom <job> <paths...>``.

Jobs, in workflow order:

  merge-accounts  VERTICES OUT             one line per id
  merge-reposts   EDGES OUT                one line per edge key
  recover-ids     VERTICES EDGES OUTDIR    recovered edges + unresolved accounts
  fill-ids        VERTICES EDGES OUT       only unknown ids filled, by exact name
  report          EDGES OUT [VERTICES]     component report (by degree, or by posts)
  diff-names      VERTICES_A VERTICES_B OUT
  labels          EDGES OUT                name,label lines
  clusters        EDGES OUT                Hash-to-Min cluster lines
  cluster-report  VERTICES EDGES CLUSTERS OUT
  raw-to-report   VERTICES EDGES OUTDIR    the whole sequence in one job
  raw-to-filled   VERTICES EDGES OUT       merge both, then fill unknown ids by exact name
  graph-files     EDGES OUTDIR             labels, clusters and report, one file each
"""

from __future__ import annotations

import argparse
import inspect
import sys

from linkloom import session as sessions
from linkloom.operators.identity import KEY_MODES
from linkloom.plans import jobs
from linkloom.sources import textio

JOBS = {
    "merge-accounts": (jobs.merge_accounts_job, 2, 2),
    "merge-reposts": (jobs.merge_reposts_job, 2, 2),
    "recover-ids": (jobs.recover_ids_job, 3, 3),
    "fill-ids": (jobs.fill_missing_ids_job, 3, 3),
    "report": (jobs.component_report_job, 2, 3),
    "diff-names": (jobs.diff_names_job, 3, 3),
    "labels": (jobs.component_labels_job, 2, 2),
    "clusters": (jobs.clusters_job, 2, 2),
    "cluster-report": (jobs.cluster_report_job, 4, 4),
    "raw-to-report": (jobs.raw_to_report_job, 3, 3),
    "raw-to-filled": (jobs.raw_to_filled_job, 3, 3),
    "graph-files": (jobs.graph_files_job, 2, 2),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--state-dir", help="shared folder for resumable rounds (labels, clusters, report)")
    parser.add_argument("--key", choices=KEY_MODES, help="tell accounts apart by name key or by its 32-bit hash")
    parser.add_argument("--on-error", choices=textio.ON_ERROR_MODES, help="stop at a line that does not parse, or drop it")
    args = parser.parse_args(argv)
    func, low, high = JOBS[args.job]
    if not low <= len(args.paths) <= high:
        parser.error(f"{args.job} takes {low} to {high} paths, got {len(args.paths)}")
    options = {k: v for k, v in vars(args).items() if k not in ("job", "paths") and v is not None}
    for name in options.keys() - inspect.signature(func).parameters.keys():
        parser.error(f"{args.job} has no option --{name.replace('_', '-')}")
    spark = sessions.session(f"linkloom {args.job}")
    try:
        func(spark, *args.paths, **options)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
