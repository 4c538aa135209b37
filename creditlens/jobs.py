"""Job entry points: each takes a SparkSession and a portfolio folder.

A portfolio folder holds the ``loan_book``, ``loan_status_feed`` and ``loan_files``
Parquet tables.  Each function here reads what its job needs from that folder, runs the
job and returns the result DataFrame, lazily: nothing runs before the caller's action,
except where a job's purpose is to write tables (those say so) and where it compares
consecutive feed events, which are put in order and written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.plans import clean as _clean
from creditlens.plans import approx as _approx
from creditlens.plans import cashflow as _cashflow
from creditlens.plans import closing as _closing
from creditlens.plans import feed as _feed
from creditlens.plans import ingest as _ingest
from creditlens.plans import intake as _intake
from creditlens.plans import losses as _losses
from creditlens.plans import models as _models
from creditlens.plans import quality as _quality
from creditlens.plans import reports as _reports
from creditlens.plans import runs as _runs
from creditlens.plans import segments as _seg
from creditlens.plans import servicing as _servicing
from creditlens.plans import validation as _validation
from creditlens.sources import store as _store
from creditlens.streaming import book as _sbook
from creditlens.streaming import feed as _sfeed
from creditlens.sources import tables as _tables


def _loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean.clean_loans(_tables.loan_book(spark, base_dir))


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean.parsed_loans(_tables.loan_book(spark, base_dir))


def clean_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 14-column clean loan view over the folder's loan book."""
    return _loans(spark, base_dir)


def register_view(spark: SparkSession, base_dir: str, name: str = "vw_accepted_clean") -> DataFrame:
    """Publishes the clean loan view under ``name``, replacing any view of that name, and reads it through SQL."""
    _tables.register_view(_loans(spark, base_dir), name)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", {"view": name})


def grade_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per grade against the pooled portfolio rate."""
    return _reports.grade_benchmark(_loans(spark, base_dir))


def vintage_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, funding, charge-off rate and worst-vintage rank per issue year."""
    return _reports.vintage_cohorts(_loans(spark, base_dir))


def risk_tier_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower risk tiers with pricing against tier and portfolio charge-off rates."""
    return _reports.risk_tier_pricing(_loans(spark, base_dir))


def state_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top states by funded exposure with share and risk flag."""
    return _reports.state_concentration(_loans(spark, base_dir))


def npa_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-performing loans by severity bucket, with recoveries."""
    return _reports.npa_recovery(_loans(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-offs per issue month with trailing mean and month-over-month change."""
    return _reports.monthly_trend(_loans(spark, base_dir))


def subgrade_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per sub-grade against the pooled rate."""
    return _seg.subgrade_benchmark(_parsed(spark, base_dir))


def purpose_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate and pricing per loan purpose against the pooled rate."""
    return _seg.purpose_benchmark(_parsed(spark, base_dir))


def term_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate and pricing per loan term against the pooled rate."""
    return _seg.term_benchmark(_parsed(spark, base_dir))


def home_ownership_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate and pricing by home ownership against the pooled rate."""
    return _seg.home_ownership_benchmark(_parsed(spark, base_dir))


def emp_length_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate and pricing by employment length against the pooled rate."""
    return _seg.emp_length_benchmark(_parsed(spark, base_dir))


def pricing_gap_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean interest rate minus charge-off rate per grade."""
    return _seg.pricing_gap_by_grade(_loans(spark, base_dir))


def grade_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per grade with a Wilson 95 % interval."""
    return _seg.grade_rate_intervals(_loans(spark, base_dir))


def exposure_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funding, payments and funding share per loan status."""
    return _seg.exposure_by_status(_loans(spark, base_dir))


def payment_progress_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and recoveries against funding per issue year."""
    return _seg.payment_progress_by_vintage(_loans(spark, base_dir))


def vintage_loss_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss given default per issue year: recoveries and unrecovered principal of charge-offs."""
    return _seg.vintage_loss_severity(_loans(spark, base_dir))


def fico_band_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per 20-point credit-score band with cumulative rate."""
    return _seg.fico_band_curve(_loans(spark, base_dir))


def dti_band_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per 5-point DTI band with cumulative rate."""
    return _seg.dti_band_curve(_loans(spark, base_dir))


def int_rate_band_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per 2-point interest-rate band with cumulative rate."""
    return _seg.int_rate_band_curve(_loans(spark, base_dir))


def income_band_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per stated-income band."""
    return _seg.income_band_curve(_parsed(spark, base_dir))


def fico_dti_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate on a credit-score x DTI band grid."""
    return _seg.fico_dti_grid(_loans(spark, base_dir))


def grade_vintage_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate per issue year and grade, ranked within the year."""
    return _seg.grade_vintage_matrix(_loans(spark, base_dir))


def state_grade_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """State x grade totals with state subtotals and a grand total."""
    return _seg.state_grade_rollup(_loans(spark, base_dir))


def risk_tier_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-tier mix and charge-off rate per state."""
    return _seg.risk_tier_by_state(_loans(spark, base_dir))


def state_risk_tier_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """High Risk share per state and issue year, with its change from the year before."""
    return _seg.state_risk_tier_drift(_loans(spark, base_dir))


def risk_tier_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-tier mix and charge-off rate per issue year."""
    return _seg.risk_tier_by_vintage(_loans(spark, base_dir))


def npa_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-performing buckets and recoveries per state."""
    return _seg.npa_by_state(_loans(spark, base_dir))


def npa_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-performing buckets and recoveries per issue year."""
    return _seg.npa_by_vintage(_loans(spark, base_dir))


def vintage_top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five largest states by funding within each issue year."""
    return _seg.vintage_top_states(_loans(spark, base_dir))


def state_share_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by funding with cumulative share."""
    return _seg.state_share_pareto(_loans(spark, base_dir))


def state_concentration_hhi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Herfindahl index of state funding, overall and per year."""
    return _seg.state_concentration_hhi(_loans(spark, base_dir))


def state_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly charge-off trend per state."""
    return _seg.state_monthly_trend(_loans(spark, base_dir))


def grade_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly charge-off trend per grade."""
    return _seg.grade_monthly_trend(_loans(spark, base_dir))


def issuance_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly origination volume with trailing mean and running total."""
    return _seg.issuance_monthly_volume(_loans(spark, base_dir))


def loan_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off flag, risk tier and NPA bucket per clean loan."""
    return _seg.loan_flags(_loans(spark, base_dir))


def emp_title_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate and pricing per normalised job title."""
    return _seg.emp_title_risk(_parsed(spark, base_dir))


def book_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the raw loan table without exact repeats (with copy counts) and reads it back."""
    out = _store.job_dir(spark, "book_dedup", base_dir) + "/loan_book_dedup"
    return _store.stored(_quality.book_dedup(_tables.loan_book(spark, base_dir)), out)


def duplicate_loan_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan ids on several raw rows, exact repeats told from conflicting records."""
    return _quality.duplicate_loan_ids(_tables.loan_book(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every raw loan column."""
    return _quality.column_profile(_tables.loan_book(spark, base_dir))


def issue_date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw issue-date texts with counts and parse results."""
    return _quality.issue_date_audit(_tables.loan_book(spark, base_dir))


def rate_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw interest-rate and DTI texts with counts and parsed values."""
    return _quality.rate_text_audit(_tables.loan_book(spark, base_dir))


def status_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct status texts of the book and the feed with their classification."""
    return _quality.status_vocabulary(_tables.loan_book(spark, base_dir), _tables.status_feed(spark, base_dir))


def loan_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantine table of raw rows failing validity checks and reads it back."""
    out = _store.job_dir(spark, "loan_quarantine", base_dir) + "/loan_quarantine"
    return _store.stored(_quality.loan_quarantine(_tables.loan_book(spark, base_dir)), out)


def book_load_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded per month with late and unparsed counts."""
    return _quality.book_load_batches(_tables.loan_book(spark, base_dir))


def borrower_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure and outcomes per borrower with several loan records."""
    return _quality.borrower_exposure(_parsed(spark, base_dir))


def repeat_borrower_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate of single against repeat borrowers."""
    return _quality.repeat_borrower_risk(_parsed(spark, base_dir))


def _feed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables.status_feed(spark, base_dir)


def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The servicing feed with redelivered copies dropped."""
    return _feed.feed_dedup(_feed_table(spark, base_dir))


def orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events naming no loan of the loan table."""
    return _feed.orphan_events(_feed_table(spark, base_dir), _tables.loan_book(spark, base_dir))


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events received more than a day after they happened."""
    return _feed.late_events(_feed_table(spark, base_dir))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantine table of unusable servicing events and reads it back."""
    out = _store.job_dir(spark, "feed_quarantine", base_dir) + "/feed_quarantine"
    df = _feed.feed_quarantine(_feed_table(spark, base_dir), _tables.loan_book(spark, base_dir))
    return _store.stored(df, out)


def status_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan's status as known at the default instant."""
    return _feed.status_as_of(_feed_table(spark, base_dir))


def status_history_scd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the status history (validity intervals per loan) and reads it back."""
    out = _store.job_dir(spark, "status_history_scd", base_dir) + "/status_history"
    return _store.stored(_feed.status_history_scd(_feed_table(spark, base_dir)), out)


def roll_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transition counts and roll rates."""
    return _feed.roll_rate_matrix(_feed_table(spark, base_dir))


def monthly_status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end loans per status rebuilt from the feed."""
    return _feed.monthly_status_snapshot(_feed_table(spark, base_dir))


def chargeoff_events_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off events by the month they happened."""
    return _feed.chargeoff_events_by_month(_feed_table(spark, base_dir))


def status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the loan table merged with the feed's latest statuses and reads it back."""
    out = _store.job_dir(spark, "status_upsert", base_dir) + "/loan_book_current_status"
    df = _feed.status_upsert(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))
    return _store.stored(df, out)


def grade_benchmark_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade benchmark before and after merging the feed."""
    return _feed.grade_benchmark_drift(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def time_to_chargeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months from issue to first charge-off per grade."""
    return _feed.time_to_chargeoff(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def status_cure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ever-delinquent loans that returned to Current, per grade."""
    return _feed.status_cure_rate(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def roll_rate_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transition counts and roll rates per loan grade."""
    return _feed.roll_rate_by_grade(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def vintage_seasoning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative charge-off rate per issue year by months on book."""
    return _feed.vintage_seasoning_curve(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def status_markov_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status mix projected twelve months ahead with the feed's roll rates."""
    return _feed.status_markov_projection(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the typed loan table parsed from the delivery files and reads it back."""
    out = _store.job_dir(spark, "csv_ingest", base_dir) + "/loan_table"
    return _ingest.csv_ingest_to_table(_tables.loan_files(spark, base_dir), out)


def incremental_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads delivery files not loaded before into the loan table; returns the load log."""
    loader = _ingest.FileLoad(spark, _store.job_dir(spark, "incremental_file_load", base_dir))
    loader.load(_tables.loan_files(spark, base_dir))
    return loader.load_log()


def portfolio_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the clean table and six report tables (restartable); rows per report."""
    raw = _tables.loan_book(spark, base_dir)
    root = _store.job_dir(spark, "portfolio_reports_run", base_dir, _store.content_tag(raw))
    return _runs.portfolio_reports_run(raw, root)


def delivery_intake_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks the delivery files' control totals, loads those that pass and writes the six reports; one row per file."""
    lines = _tables.loan_files(spark, base_dir)
    return _intake.delivery_intake_run(lines, _store.job_dir(spark, "delivery_intake_run", base_dir, _store.content_tag(lines)))


def clean_table_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the clean table partitioned by issue year and reads it back."""
    path = _store.job_dir(spark, "clean_table_store", base_dir) + "/clean_loans"
    return _runs.clean_table_store(_tables.loan_book(spark, base_dir), path)


def report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the six reports as CSV files; rows per report."""
    root = _store.job_dir(spark, "report_csv_export", base_dir)
    return _runs.report_csv_export(_tables.loan_book(spark, base_dir), root)


def incremental_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies pending load months to stored per-month totals; returns the trend."""
    job = _runs.IncrementalMonthlyTrend(spark, _store.job_dir(spark, "incremental_monthly_trend", base_dir))
    job.apply(_tables.loan_book(spark, base_dir))
    return job.report()


def loan_book_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the loan book, in batches of whole load years, into the current-loan table."""
    raw = _tables.loan_book(spark, base_dir)
    table = _runs.LoanBookUpsert(spark, _store.job_dir(spark, "current_loans", base_dir))
    for months in _runs.load_batches(raw):
        table.merge(raw.where(_runs.in_months("loaded_at", months)))
    return table.table()


def approx_distinct_borrowers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct borrowers per state."""
    return _approx.approx_distinct_borrowers_by_state(_parsed(spark, base_dir))


def approx_quantiles_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of DTI and credit score per grade."""
    return _approx.approx_quantiles_by_grade(_loans(spark, base_dir))


def approx_top_emp_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent normalised job titles."""
    return _approx.approx_top_emp_titles(_parsed(spark, base_dir))


def stratified_loan_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-percent seeded sample of clean loans drawn within each grade."""
    return _approx.stratified_loan_sample(_loans(spark, base_dir))


def _model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the default model for the loan book's present files is saved."""
    return _store.job_dir(spark, "default_model", base_dir, _store.content_tag(_tables.loan_book(spark, base_dir))) + "/model"


def default_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits and saves the logistic default model; returns its coefficients."""
    path = _model_path(spark, base_dir)
    coefficients = _models.default_model_train(_loans(spark, base_dir), model_path=path)
    _store.write_text(spark, f"{path}.saved", "")
    return coefficients


def default_score_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores open loans with the default model (scores are written); compares per grade."""
    loans = _loans(spark, base_dir)
    path = _model_path(spark, base_dir)
    if _store.read_text(spark, f"{path}.saved") is not None:  # written after the whole model
        coef = _models.coefficients(_models.load_model(spark, path))
    else:
        model = _models.fit_default_model(loans)
        model.write().overwrite().save(path)
        _store.write_text(spark, f"{path}.saved", "")
        coef = _models.coefficients(model)
    scores_path = _store.job_dir(spark, "default_score_by_grade", base_dir) + "/loan_scores"
    scores = _store.stored(_models.score_loans(loans, coef), scores_path)
    return _models.default_score_by_grade(loans, coef, scores)


def default_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward test of the default model, one row per issue year."""
    return _validation.default_model_backtest(_loans(spark, base_dir))


def score_discrimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each risk measure separates charged-off from repaid loans."""
    return _validation.score_discrimination(_loans(spark, base_dir))


def cashflow_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal and interest still due on current loans per month."""
    return _cashflow.cashflow_forecast(_tables.loan_book(spark, base_dir))


def expected_credit_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loss on open loans per grade."""
    return _losses.expected_credit_loss(_loans(spark, base_dir))


def portfolio_loss_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Losses on all open loans that are exceeded only with small probabilities."""
    return _losses.portfolio_loss_distribution(_loans(spark, base_dir))


def realised_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly return of finished loans per grade, after defaults."""
    return _losses.realised_return(_tables.loan_book(spark, base_dir))


def collections_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans that are late now, since when, and how much is outstanding."""
    return _servicing.collections_worklist(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def vintage_loss_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge-off rate of each issue month, projected to 36 months on book."""
    return _servicing.vintage_loss_projection(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir))


def month_end_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the close of every ended month once and all restated figures; returns both."""
    root = _store.job_dir(spark, "month_end_close", base_dir)
    return _closing.month_end_close(_tables.loan_book(spark, base_dir), _feed_table(spark, base_dir), root)


def borrower_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means risk segments on credit score, DTI and interest rate."""
    return _models.borrower_segments(_loans(spark, base_dir))


def _stream_dirs(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    root = _store.job_dir(spark, job, base_dir)
    return root, root + "/_checkpoint"


def stream_book_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the loan book through cleaning into the clean table; returns the table."""
    root, ckpt = _stream_dirs(spark, "stream_book_clean", base_dir)
    source = _tables.table_path(base_dir, _tables.LOAN_BOOK)
    return _sbook.stream_book_clean(spark, source, root + "/clean_loans", ckpt)


def stream_grade_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the loan book into running per-grade totals; returns the benchmark."""
    root, ckpt = _stream_dirs(spark, "stream_grade_benchmark", base_dir)
    source = _tables.table_path(base_dir, _tables.LOAN_BOOK)
    return _sbook.stream_grade_benchmark(spark, source, root + "/state", ckpt)


def stream_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the feed into an event table without redeliveries; returns the table."""
    root, ckpt = _stream_dirs(spark, "stream_feed_dedup", base_dir)
    source = _tables.table_path(base_dir, _tables.STATUS_FEED)
    return _sfeed.stream_feed_dedup(spark, source, root + "/events", ckpt)


def stream_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the feed into a live latest-status table; returns the table."""
    root, ckpt = _stream_dirs(spark, "stream_status_upsert", base_dir)
    source = _tables.table_path(base_dir, _tables.STATUS_FEED)
    return _sfeed.stream_status_upsert(spark, source, root, ckpt)


def stream_daily_chargeoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the feed into daily charge-off counts; returns them."""
    root, ckpt = _stream_dirs(spark, "stream_daily_chargeoffs", base_dir)
    source = _tables.table_path(base_dir, _tables.STATUS_FEED)
    return _sfeed.stream_daily_chargeoffs(spark, source, root, ckpt)


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the feed into per-day lateness totals; returns them."""
    root, ckpt = _stream_dirs(spark, "stream_late_arrivals", base_dir)
    source = _tables.table_path(base_dir, _tables.STATUS_FEED)
    return _sfeed.stream_late_arrivals(spark, source, root, ckpt)
