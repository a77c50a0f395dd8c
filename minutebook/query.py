"""Run a predefined query and show or save its result. Omit the name to list all queries.

Query parameters come from the same options as the scheduled jobs, so the default period is the
previous month.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from minutebook import options, plans
from minutebook.periods import add_months
from minutebook.session import build_session
from minutebook.sinks.store import Store

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in :mod:`minutebook.plans`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        if not module.name.endswith("_sql")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }


def resolve_query_arguments(
    query: Query, args: argparse.Namespace
) -> dict[str, object]:
    """Resolve a query's arguments from the CLI options, matching by parameter name or type."""
    billing = options.build_billing_settings(args)
    month_start = args.run_date.replace(day=1)
    values_by_name = {
        "out_dir": args.out,
        "limits": billing.clients,
        "excluded": args.exclude,
        "template_path": args.template,
        "periods": (billing.period.key,),
        "first": add_months(month_start, 1),
        **dict.fromkeys(("synced_at", "moment"), args.synced_at),
        **dict.fromkeys(("cutover", "train_before"), billing.period.reference_date),
        **dict.fromkeys(("cutoff", "active_since", "month"), month_start),
    }
    settings = (
        billing,
        options.build_send_settings(args),
        options.build_digest_settings(args),
    )
    settings_by_type = {type(config): config for config in settings}
    return {
        name: (
            settings_by_type[parameter.annotation]
            if name == "settings"
            else values_by_name[name]
        )
        for name, parameter in inspect.signature(query).parameters.items()
        if name == "settings" or name in values_by_name
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="minutebook-query", description=__doc__)
    parser.add_argument("name", nargs="?", help="the query to run")
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--out", help="folder to store the rows in; default: show the first few"
    )
    options.add_settings_arguments(parser)
    args = parser.parse_args(argv)
    queries = discover_queries()

    if args.name is None:
        for name, query in sorted(queries.items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    elif args.name not in queries:
        parser.error(f"there is no query {args.name}; leave out the name to list them")
    elif args.data is None:
        parser.error("a query needs --data")
    else:
        spark, query = build_session(), queries[args.name]
        result_df = query(spark, args.data, **resolve_query_arguments(query, args))
        if args.out is None:
            result_df.show()
        else:
            saved_df = Store(spark, args.out).save(f"{args.name}_result", result_df)
            print(f"{saved_df.count()} rows stored")


if __name__ == "__main__":
    main()
