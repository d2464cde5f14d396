"""Option groups shared by subcommands. Each function adds one group to a parser."""

from __future__ import annotations

import argparse
import inspect

from vacancylake.jobs.models import MODELS
from vacancylake.plans.search import DEFAULT_SEARCH, SPONSORSHIP_MODES
from vacancylake.queries.catalog import all_queries
from vacancylake.sources.board import HITS_PER_SEARCH, KEYWORDS, SEARCH_LOCATION
from vacancylake.sources.responses import POSTING_URL_PREFIX

# API keys are read from the environment to keep them out of process lists and shell history.
BOARD_KEY_ENV_VAR = "VACANCYLAKE_BOARD_KEY"
MODEL_KEY_ENV_VAR = "VACANCYLAKE_MODEL_KEY"


def warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse folder")


def landing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="the folder where responses land"
    )


def data(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="a warehouse or a folder of NAME.parquet tables; only read",
    )


def url_prefix(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--url-prefix",
        default=POSTING_URL_PREFIX,
        help="what precedes the job id in a posting's url",
    )


def checkpoint(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        help="read only the responses landed since the run that last used this folder",
    )


def load_from(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-from", help="a folder of NAME.parquet tables to fill new tables from"
    )


def source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="where to read from")


def board(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--api-url",
        required=True,
        help=f"the board's API; its key is read from {BOARD_KEY_ENV_VAR}",
    )
    parser.add_argument("--keywords", nargs="+", default=KEYWORDS)
    parser.add_argument("--locations", nargs="+", default=[SEARCH_LOCATION])
    parser.add_argument(
        "--hits",
        type=int,
        default=HITS_PER_SEARCH,
        help="the hits to ask for in each search",
    )
    parser.add_argument(
        "--all-pages",
        action="store_true",
        help="ask for further pages as long as they are full",
    )
    parser.add_argument(
        "--concurrency", type=int, default=8, help="the most calls in flight at once"
    )


def extractor(parser: argparse.ArgumentParser) -> None:
    extractor_group = parser.add_mutually_exclusive_group()
    extractor_group.add_argument(
        "--rules",
        metavar="SKILL_TERMS",
        help="read by rule, with this Parquet vocabulary",
    )
    extractor_group.add_argument(
        "--hosted",
        nargs=2,
        metavar=("ENDPOINT", "MODEL"),
        help=f"ask a chat-completions service; its key is read from {MODEL_KEY_ENV_VAR}",
    )
    parser.add_argument(
        "--concurrency", type=int, default=8, help="the most calls in flight at once"
    )


def storage_limit(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--storage-limit",
        type=int,
        help="store only this many characters of a description",
    )


def reading_limit(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--reading-limit",
        type=int,
        help="extract from only this many characters of a description",
    )


def batch_bytes(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="let a stream work in batches of about this many bytes",
    )


def models(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--only", nargs="+", choices=[model.name for model in MODELS], metavar="MODEL"
    )


def watch(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state",
        required=True,
        help="the folder for the streams' input and checkpoints",
    )
    parser.add_argument(
        "--saved-searches", help="a Parquet table of the searches to alert"
    )


def search(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--term", default="", help="a regular expression to find in title or company"
    )
    parser.add_argument(
        "--literal", action="store_true", help="take the term as plain text"
    )
    parser.add_argument("--sponsorship", choices=SPONSORSHIP_MODES, default="all")
    facets = {
        "--seniority": DEFAULT_SEARCH.seniorities,
        "--work-mode": DEFAULT_SEARCH.work_modes,
        "--contract-type": DEFAULT_SEARCH.contract_types,
    }
    for facet, defaults in facets.items():
        help_text = f"by default {', '.join(defaults)}; without values, any"
        parser.add_argument(
            facet, nargs="*", default=defaults, metavar="VALUE", help=help_text
        )


def query(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.epilog = "\n".join(
        f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )


def output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="without --output, the number of rows to print",
    )
