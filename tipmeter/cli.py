"""The command line: `python -m tipmeter <command>`, or the same through `spark-submit`."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tipmeter.config import (
    SAMPLE_CAPS,
    SEED,
    SERVICE_NAMES,
    SERVICES,
    VALID_MONTH,
    YEAR,
    Service,
)
from tipmeter.errors import InputError, TipmeterError
from tipmeter.models.boosting import BoostingSettings
from tipmeter.models.bundles import load_bundles
from tipmeter.operators import maps, summaries
from tipmeter.operators.reports import overview_text
from tipmeter.operators.requests import FORM_DEFAULTS
from tipmeter.plans import build, explore, incremental, ingest, serve
from tipmeter.plans.atlas import MapCatalog
from tipmeter.plans.backfill import BackfilledTable
from tipmeter.plans.change_log import write_change_log
from tipmeter.plans.mixed_parts import load_mixed_parts
from tipmeter.plans.promotion import ModelRegistry
from tipmeter.plans.settlement import settle_trips
from tipmeter.queries.catalog import REPORTS
from tipmeter.runtime.scratch import scratch_scope
from tipmeter.runtime.session import get_session
from tipmeter.sources.artifacts import open_artifacts
from tipmeter.sources.conform import require_input
from tipmeter.sources.trip_data import TripData, open_trip_data
from tipmeter.sources.trips import read_reissues
from tipmeter.sources.zones import read_shapes
from tipmeter.streaming import requests as request_streams
from tipmeter.streaming import trips as trip_streams
from tipmeter.streaming.deliveries import ConformedLandingZone, LatestDeliveryTable
from tipmeter.streaming.sources import (
    pin_months,
    read_request_stream,
    read_trip_streams,
)

_MAX_DISPLAY_ROWS = 200

_TRIP_STREAMS = {
    "model-table": trip_streams.live_model_table,
    "zone-summary": trip_streams.live_zone_summary,
    "hourly-windows": trip_streams.live_hourly_windows,
}


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _data(spark: SparkSession, args: Namespace) -> TripData:
    return open_trip_data(spark, args.data, args.year)


def _service(args: Namespace) -> Service:
    return SERVICES[SERVICE_NAMES.index(args.service)]


def _read_prepared_table(spark: SparkSession, args: Namespace) -> DataFrame:
    table = ingest.open_training_table(spark, args.prepared)
    require_input(spark, table.path)
    return table.read()


def _filter_by_service(rows: DataFrame, args: Namespace) -> DataFrame:
    return rows.where(rows.taxi_type == args.service) if args.service else rows


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build models, metrics, summaries and notes from raw trips."""
    caps = None if args.caps is None else {**SAMPLE_CAPS, **dict(args.caps)}
    settings = BoostingSettings(compact=args.compact)
    artifacts = build.build_artifacts(
        spark,
        args.data,
        args.artifacts,
        args.seed,
        caps,
        args.year,
        settings,
        args.keep,
    )
    _show(build.build_report(artifacts))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the raw trips by service and month, and quarantine those that cleaning drops."""
    data = _data(spark, args)
    ingest.ingest_trips(data, args.output)
    ingest.quarantine_trips(data, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Store the training table, continuing where an earlier run stopped."""
    job = incremental.ResumableBuild(spark, args.output)
    job.run(_data(spark, args))
    _show(job.report().orderBy("taxi_type", "pickup_month"))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Keep the training table and its monthly summary current, also when files arrive late."""
    job = BackfilledTable(spark, args.output)
    job.update(_data(spark, args))
    _show(job.report().orderBy("taxi_type", "pickup_month"))


def _load_parts(spark: SparkSession, args: Namespace) -> None:
    """Store a trip table whose parts differ in schema, and quarantine those that lack a column."""
    _show(
        load_mixed_parts(spark, args.parts, args.output, _service(args)).orderBy(
            "source_file"
        )
    )


def _spatial(spark: SparkSession, args: Namespace) -> None:
    """Store a prepared training table again, with the spatial features of its trips."""
    outlines = maps.feature_outlines(read_shapes(spark, args.shapes))
    ingest.write_spatial_table(_read_prepared_table(spark, args), outlines, args.output)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit new versions on a prepared training table, and serve those that are no worse."""
    registry = ModelRegistry(spark, args.registry)
    table = _read_prepared_table(spark, args)
    settings = BoostingSettings(compact=args.compact)
    registry.retrain(table, args.last_fit_month, args.valid_month, settings=settings)
    _show(registry.versions().orderBy("taxi_type", "version"))


def _reissue(spark: SparkSession, args: Namespace) -> None:
    """Replace months of a stored training table by their republished files."""
    job = incremental.ReissuableTable(spark, args.output)
    job.apply(_data(spark, args), read_reissues(spark, args.reissues, _service(args)))
    _show(job.summary().orderBy("taxi_type", "pickup_month"))


def _settle(spark: SparkSession, args: Namespace) -> None:
    """Store the raw trips without refunds and the trips that those cancel."""
    refunds = settle_trips(_data(spark, args).trips, args.output)
    paired = refunds.cancelled_trip_id.isNotNull().alias("paired")
    _show(refunds.groupBy("taxi_type", paired).count().orderBy("taxi_type", "paired"))


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Log the trips that each republished file adds, drops and corrects."""
    first = _data(spark, args).service_rows(_service(args))
    log = write_change_log(
        first, read_reissues(spark, args.reissues, _service(args)), args.output
    )
    key = ("source_file", "edition", "change")
    _show(log.groupBy(*key).count().orderBy(*key))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Add newly delivered files to a stored zone summary."""
    incremental.IncrementalZoneSummary(spark, args.output).merge(_data(spark, args))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Load every artifact of a build and count its records."""
    _show(build.build_artifact_inventory(open_artifacts(spark, args.artifacts)))


def _overview(spark: SparkSession, args: Namespace) -> None:
    """Print a build's headline metrics, dataset notes and preview rows."""
    artifacts = open_artifacts(spark, args.artifacts)
    print(overview_text(artifacts.read_metrics()))
    print(artifacts.read_notes())
    _show(artifacts.read_table("sample_rows").where("in_preview").orderBy("sample_no"))


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Print a build's trends and top zones."""
    artifacts = open_artifacts(spark, args.artifacts)
    tables = artifacts.read_tables(
        ["monthly_summary", "hourly_summary", "zone_summary"]
    )
    monthly, hourly, zones = (
        _filter_by_service(table, args) for table in tables.values()
    )
    _show(
        summaries.build_trend_series(monthly, hourly).orderBy(
            "taxi_type", "chart", "point_no"
        )
    )
    _show(summaries.top_zones(zones).orderBy("taxi_type", "zone_rank"))


def _map(spark: SparkSession, args: Namespace) -> None:
    """Print a borough's leaderboard and store its map markers."""
    zones = open_artifacts(spark, args.artifacts).read_table("zone_summary")
    zones = _filter_by_service(zones, args)
    borough = maps.choose_borough(
        zones, explore.read_centroids(spark, args.shapes), args.borough
    )
    leaderboard = summaries.borough_leaderboard(zones, borough)
    _show(
        leaderboard.where(leaderboard.metric == args.metric).orderBy(
            "taxi_type", "list_no"
        )
    )
    serve.publish_map(zones, read_shapes(spark, args.shapes), args.output, borough)


def _atlas(spark: SparkSession, args: Namespace) -> None:
    """Store the maps of all boroughs, and print their catalogue."""
    _show(
        MapCatalog(spark, args.output)
        .publish(args.artifacts, args.shapes)
        .orderBy(*maps.MAP_KEY)
    )


def _panels(spark: SparkSession, args: Namespace) -> None:
    """Print one service's charts, top zones and map as a single table."""
    chosen = (args.service, args.metric, args.borough)
    panels = explore.build_service_panels(spark, args.artifacts, args.shapes, *chosen)
    _show(panels.orderBy("panel", "list_no"))


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Estimate the tip of one hypothetical trip."""
    trip = {
        name: getattr(args, name)
        for name in ("pickup_zone", "dropoff_zone", *FORM_DEFAULTS)
    }
    _show(serve.predict_trip(spark, args.artifacts, **trip).drop("request_id"))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of requests, storing answers and refusals apart."""
    serve.answer_requests(
        spark, args.requests, args.artifacts, args.output, args.registry
    )


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Store what each feature contributes to the scores of a Parquet table of requests."""
    serve.explain_requests(
        spark, args.requests, args.artifacts, args.output, args.registry
    )


def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Keep a service's training table current from files that drift and are republished."""
    data, service = _data(spark, args), _service(args)
    table = LatestDeliveryTable(
        args.landing, args.output, service, data, args.final_listing
    )
    table.start(args.every).awaitTermination()


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Relay a service's arriving files in the standard types, as a landing for stream-trips."""
    landing = ConformedLandingZone(spark, args.landing, args.output, _service(args))
    landing.start(args.every).awaitTermination()


def _stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the trip files that arrive in <landing>/<service>."""
    data = _data(spark, args)
    files = pin_months(data.files, args.output)
    trips = read_trip_streams(
        spark, args.landing, files, year=args.year, listing_is_final=args.final_listing
    )
    if args.table in _TRIP_STREAMS:
        table = _TRIP_STREAMS[args.table](trips, data.lookup, args.output)
    elif args.artifacts:
        models = load_bundles(spark, args.artifacts)
        table = trip_streams.build_model_monitor_stream(
            trips, data.lookup, args.output, models
        )
    else:
        raise InputError("The model monitor needs --artifacts")
    table.start(args.every).awaitTermination()


def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Answer or count the requests that arrive in <landing>."""
    requests = read_request_stream(spark, args.landing)
    options = open_artifacts(spark, args.artifacts).read_table("zone_options")
    if args.table == "demand":
        table = request_streams.build_demand_stream(requests, options, args.output)
    else:
        models = load_bundles(spark, args.artifacts)
        table = request_streams.build_prediction_stream(
            requests, options, args.output, models
        )
    table.start(args.every).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on raw data, and print its first rows or save all of it."""
    rows = REPORTS[args.name](spark, args.data)
    if args.save:
        rows.write.parquet(args.save)
    else:
        _show(rows)


def _cap(text: str) -> tuple[str, int]:
    service, _, trips = text.partition("=")
    if service not in SERVICE_NAMES or not trips.isdecimal():
        raise ArgumentTypeError(f"expected a cap such as yellow=30000, not {text}")
    return service, int(trips)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tipmeter", description="Analyse and predict taxi tips.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *operands: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for operand in operands:
            options.add_argument(operand)
        if "data" in operands:
            options.add_argument("--year", type=int, default=YEAR)
        if run in (_build, _retrain):
            options.add_argument(
                "--compact",
                action="store_true",
                help="fit on level means, not one-hot categories",
            )
        return options

    options = command(_build, "data", "artifacts")
    options.add_argument("--seed", type=int, default=SEED)
    options.add_argument(
        "--keep", type=int, metavar="BUILDS", help="by default all builds stay"
    )
    options.add_argument(
        "--caps",
        nargs="*",
        type=_cap,
        metavar="SERVICE=TRIPS",
        help=f"sample each monthly file, by default down to {SAMPLE_CAPS}",
    )

    command(_ingest, "data", "output")
    command(_prepare, "data", "output")
    command(_backfill, "data", "output")
    of_reissues = command(_reissue, "data", "reissues", "output")
    of_parts = command(_load_parts, "parts", "output")
    of_changes = command(_changes, "data", "reissues", "output")
    for options in (of_reissues, of_parts, of_changes):
        options.add_argument("--service", choices=SERVICE_NAMES, required=True)
    command(_settle, "data", "output")
    command(_merge, "data", "output")
    command(_spatial, "prepared", "shapes", "output")
    options = command(_retrain, "prepared", "registry")
    options.add_argument("--last-fit-month", type=int, default=VALID_MONTH - 1)
    options.add_argument("--valid-month", type=int, default=VALID_MONTH)

    command(_check, "artifacts")
    command(_overview, "artifacts")
    of_trends = command(_explore, "artifacts")
    of_map = command(_map, "artifacts", "shapes", "output")
    of_map.add_argument(
        "--metric", choices=summaries.LEADERBOARD_METRICS, default="tip_rate"
    )
    for options in (of_trends, of_map):
        options.add_argument("--service", choices=SERVICE_NAMES, help="by default all")
    command(_atlas, "artifacts", "shapes", "output")
    of_panels = command(_panels, "artifacts", "shapes")
    of_panels.add_argument("--service", choices=SERVICE_NAMES, required=True)
    of_panels.add_argument("--metric", choices=maps.MAP_METRICS, default="tip_rate")
    for options in (of_map, of_panels):
        options.add_argument(
            "--borough", help="by default the one with the most trips on the map"
        )

    options = command(_predict, "artifacts", "pickup_zone", "dropoff_zone")
    for field, default in FORM_DEFAULTS.items():
        options.add_argument(
            f"--{field.replace('_', '-')}", type=type(default), default=default
        )
    for run in (_score, _explain):
        options = command(run, "requests", "artifacts", "output")
        options.add_argument(
            "--registry", help="use the versions that retrain put in service"
        )

    of_trips = command(_stream_trips, "landing", "data", "output")
    of_trips.add_argument(
        "--table", choices=[*_TRIP_STREAMS, "model-monitor"], required=True
    )
    of_trips.add_argument(
        "--artifacts", help="the build whose models the monitor watches"
    )
    of_deliveries = command(_stream_deliveries, "landing", "data", "output")
    of_conversion = command(_convert, "landing", "output")
    for options in (of_deliveries, of_conversion):
        options.add_argument("--service", choices=SERVICE_NAMES, required=True)
    for options in (of_trips, of_deliveries):
        options.add_argument(
            "--final-listing",
            action="store_true",
            help="skip unlisted files instead of stopping",
        )
    of_requests = command(_stream_requests, "landing", "artifacts", "output")
    of_requests.add_argument("--table", choices=["answers", "demand"], required=True)
    for options in (of_trips, of_deliveries, of_conversion, of_requests):
        options.add_argument(
            "--every", help="such as '1 minute'; without it, stop when caught up"
        )

    options = command(_report)
    options.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    options.add_argument("data")
    options.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the rows, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            args.run(get_session(), args)
    except TipmeterError as error:
        print(f"tipmeter: {error}", file=sys.stderr)
        return 1
    return 0
