"""Table-level jobs: each takes a session and the folder holding the parquet tables.

Every job reads the tables it needs from ``tables_dir`` (``translog``,
``rewards``, ``model_import``, ``requests``), composes the operators of
``nextitem.operators`` and returns a lazy DataFrame; jobs that must leave a
table behind (exports, quarantines, fitted levels) write it below the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from nextitem.functions.log_rules import END_STATE, delivery_day, kept_line, register_of
from nextitem.operators import baskets, histories, log_quality, log_stats, policy, refits, transitions, values
from nextitem.operators.indexing import broadcast_if_small
from nextitem.plans import publishing, tuning
from nextitem.plans.runner import training_pipeline
from nextitem.sources import model_csv, tables
from nextitem.workspace import is_complete, materialize, new_run_dir, write_table

PROBABILITY_SCHEMA = StructType(
    [
        StructField("antecedent", StringType()),
        StructField("consequent", StringType()),
        StructField("probability", DoubleType()),
    ]
)

GAMMA = 0.5
DEPTH = 10
RUNNER_DEPTH = 4
TOP_K = 3
SEED = 42
EPSILON = 0.1
ATTEMPTS = 10
# End of the training period of the offline hit-rate check: the log's first three weeks.
HIT_RATE_TRAIN_UNTIL = "2026-02-23 00:00:00"
TUNED_GAMMAS = (0.25, 0.5, 1.0)
TUNED_DEPTHS = (1, 4, 10)


# ---------------------------------------------------------------- inputs

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.translog(spark, tables_dir)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.filter_log(_log(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str, end_state: str | None = None) -> DataFrame:
    return transitions.counts_from_log(_log(spark, tables_dir), end_state=end_state)


def _edges(spark: SparkSession, tables_dir: str, end_state: str | None = None) -> DataFrame:
    return transitions.transition_probabilities(_counts(spark, tables_dir, end_state))


def _rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.rewards(spark, tables_dir)


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.valid_model(tables.model_import(spark, tables_dir))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.requests(spark, tables_dir)


def fitted_model(spark: SparkSession, tables_dir: str, depth: int = DEPTH, end_state: str | None = None) -> DataFrame:
    """The rewarded action-value model of the log, levels written to a fresh run folder."""
    return values.fit_action_values(
        _edges(spark, tables_dir, end_state),
        _rewards(spark, tables_dir),
        gamma=GAMMA,
        depth=depth,
        store=new_run_dir(spark, "fit"),
    )


def runner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runner's model: depth 4, gamma 0.5, every reward 1.0."""
    return values.fit_action_values(
        _edges(spark, tables_dir), None, gamma=GAMMA, depth=RUNNER_DEPTH, store=new_run_dir(spark, "runner-fit")
    )


# ---------------------------------------------------------------- log hygiene

def filter_translog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir)


def quarantine_bad_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes dropped lines with their reason to a quarantine table and kept lines to the
    filtered log; returns ``(seq, reason)`` of the quarantine table."""
    log = _log(spark, tables_dir)
    run = new_run_dir(spark, "quarantine")
    quarantined = write_table(log_quality.quarantine(log), f"{run}/quarantine")
    write_table(transitions.filter_log(log), f"{run}/filtered")
    return quarantined.select("seq", "reason")


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.quality_report(_log(spark, tables_dir))


def dedupe_translog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.dedupe_log(_log(spark, tables_dir))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.file_row_counts(_log(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.late_rows(_log(spark, tables_dir))


def transactions_spanning_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.transactions_spanning_files(_log(spark, tables_dir))


def item_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.item_text_variants(_log(spark, tables_dir))


def validate_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_quality.validate_rewards(_rewards(spark, tables_dir), log_quality.kept_items(_log(spark, tables_dir)))


def drop_marker_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that name a real item (no register markers, no missing item)."""
    return transitions.drop_marker_items(_log(spark, tables_dir))


def keep_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines whose type is exactly the sale type."""
    return transitions.keep_transaction_type(_log(spark, tables_dir))


# ---------------------------------------------------------------- log statistics

def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.item_popularity(_kept(spark, tables_dir))


def transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.transaction_stats(_log(spark, tables_dir))


def transaction_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.length_histogram(_kept(spark, tables_dir))


def approx_transaction_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.length_quantiles(_kept(spark, tables_dir))


def daily_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.daily_summary(_log(spark, tables_dir))


def daily_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return log_stats.daily_transition_counts(log.where(kept_line()).select("seq", "transactID", "itemID", "ts"))


def approx_distinct_transactions_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.approx_transactions_per_item(_kept(spark, tables_dir))


def heavy_hitter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.heavy_hitter_pairs(_counts(spark, tables_dir))


def register_transition_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register and item: pairs seen and the total variation distance between the register's
    next-item distribution and the one over all registers."""
    log = _log(spark, tables_dir).withColumn("register", register_of())
    kept = log.where(kept_line() & F.col("register").isNotNull()).select("seq", "transactID", "itemID", "register")
    pairs = transitions.drop_self_transitions(transitions.adjacent_pairs(kept, extra=("register",)))
    return log_stats.transition_drift(pairs, "register")


def sampled_transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.sampled_transition_probabilities(_kept(spark, tables_dir))


# ---------------------------------------------------------------- transition graph

def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.adjacent_pairs(_kept(spark, tables_dir))


def drop_self_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs of kept lines without pairs of an item with itself."""
    return transitions.drop_self_transitions(transitions.adjacent_pairs(_kept(spark, tables_dir)))


def mark_endings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent pairs of kept lines plus each transaction's last item paired with the end state."""
    return transitions.adjacent_pairs(_kept(spark, tables_dir), end_state=END_STATE)


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir)


def transition_counts_with_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, END_STATE)


def antecedent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.antecedent_totals(_counts(spark, tables_dir))


def transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def successor_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.successor_lists(_edges(spark, tables_dir))


def successor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.successor_lookup(_rewards(spark, tables_dir), _edges(spark, tables_dir))


def exit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.exit_rates(_counts(spark, tables_dir, END_STATE))


def start_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.start_states(_kept(spark, tables_dir))


def top_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.top_transitions(_counts(spark, tables_dir), 100)


def self_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.self_transition_counts(_kept(spark, tables_dir))


def terminal_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.terminal_states(_counts(spark, tables_dir))


def reachable_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_stats.reachable_states(_counts(spark, tables_dir), 4)


def most_likely_next_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.most_likely_next(_edges(spark, tables_dir))


def write_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the transition probabilities as headed CSV and returns the file read back."""
    path = new_run_dir(spark, "probabilities-csv")
    model_csv.write_table_csv(_edges(spark, tables_dir), path)
    return model_csv.read_table_csv(spark, path, PROBABILITY_SCHEMA)


# ---------------------------------------------------------------- action values

def attach_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.attach_rewards(_edges(spark, tables_dir), _rewards(spark, tables_dir))


def reward_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.reward_coverage(_edges(spark, tables_dir), _rewards(spark, tables_dir))


def fit_action_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitted_model(spark, tables_dir)


def discounted_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transition's one-step value ``p * gamma^d * R`` at depths 0..9."""
    return values.discounted_rewards(_edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH)


def path_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best depth-10 walk entering each transition's destination with its probability at depths 0..9."""
    edges = materialize(_edges(spark, tables_dir), "probe-edges")
    probes = (
        edges.select(F.col("consequent").alias("state"), "probability")
        .distinct()
        .select("state", "probability", F.explode(F.sequence(F.lit(0), F.lit(DEPTH - 1))).alias("depth"))
    )
    return values.path_values(probes, edges, _rewards(spark, tables_dir), GAMMA, DEPTH, store=new_run_dir(spark, "probes"))


def select_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model's choice per premise under the greedy ordering (highest value first)."""
    return values.select_action(_model(spark, tables_dir), -F.col("value"))


def train_with_end_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitted_model(spark, tables_dir, end_state=END_STATE)


def state_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.state_values(
        _edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH, store=new_run_dir(spark, "state-values")
    )


def action_values_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.depth_sweep(
        _edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH, store=new_run_dir(spark, "sweep")
    )


def converged_action_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.converged_action_values(
        _edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, store=new_run_dir(spark, "converged")
    )


def greedy_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.greedy_action(fitted_model(spark, tables_dir))


def premise_action_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.premise_action_summary(fitted_model(spark, tables_dir))


def next_best_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item, the three items best to offer next under the runner's model."""
    return policy.rank_actions(runner_model(spark, tables_dir), TOP_K)


def _counts_before_and_after(spark: SparkSession, tables_dir: str, train_until: str) -> tuple[DataFrame, DataFrame]:
    """Transition counts of the lines before ``train_until`` and of the lines from then on."""
    kept = _log(spark, tables_dir).where(kept_line() & F.col("ts").isNotNull())
    cut = F.lit(train_until).cast("timestamp_ntz")
    before, after = (
        transitions.transition_counts(transitions.adjacent_pairs(kept.where(part).select("seq", "transactID", "itemID"), distinct_lines=True))
        for part in (F.col("ts") < cut, F.col("ts") >= cut)
    )
    return before, after


def _trained_and_tested(
    spark: SparkSession, tables_dir: str, train_until: str, rewards: DataFrame | None, depth: int
) -> tuple[DataFrame, DataFrame]:
    """The top three items per premise of a model of the lines before ``train_until``, and the
    transition counts of the lines after it."""
    before, after = _counts_before_and_after(spark, tables_dir, train_until)
    model = values.fit_action_values(
        transitions.transition_probabilities(before), rewards, GAMMA, depth, store=new_run_dir(spark, "hit-rate")
    )
    return policy.rank_actions(model, TOP_K), after


def next_item_hit_rate(spark: SparkSession, tables_dir: str, train_until: str = HIT_RATE_TRAIN_UNTIL) -> DataFrame:
    """Train the runner's model on lines before ``train_until``; count later pairs whose
    next item is among the top three offered."""
    top, test_pairs = _trained_and_tested(spark, tables_dir, train_until, None, RUNNER_DEPTH)
    premises = top.select(F.col("premise").alias("antecedent")).distinct().withColumn("_covered", F.lit(True))
    offered = top.select(F.col("premise").alias("antecedent"), F.col("conclusion").alias("consequent"), F.lit(True).alias("_hit"))
    checked = test_pairs.join(premises, "antecedent", "left").join(offered, ["antecedent", "consequent"], "left")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return checked.agg(
        total(F.col("frequency")).alias("test_pairs"),
        total(F.when(F.col("_covered"), F.col("frequency"))).alias("covered"),
        total(F.when(F.col("_hit"), F.col("frequency"))).alias("hits"),
    )


def reward_weighted_hit_rate(spark: SparkSession, tables_dir: str, train_until: str = HIT_RATE_TRAIN_UNTIL) -> DataFrame:
    """The share of later purchases' rewards that the top three of the rewarded depth-10 model,
    trained on lines before ``train_until``, would have offered."""
    rewards = _rewards(spark, tables_dir)
    top, test_pairs = _trained_and_tested(spark, tables_dir, train_until, rewards, DEPTH)
    offered = top.select(F.col("premise").alias("antecedent"), F.col("conclusion").alias("consequent"), F.lit(True).alias("_hit"))
    by_item = rewards.select(F.col("state").alias("consequent"), F.col("reward").cast("double").alias("_reward"))
    earned = F.col("frequency") * F.coalesce("_reward", F.lit(values.DEFAULT_REWARD))
    checked = test_pairs.join(by_item, "consequent", "left").join(offered, ["antecedent", "consequent"], "left")
    totals = checked.agg(
        F.coalesce(F.sum(earned), F.lit(0.0)).alias("total_reward"),
        F.coalesce(F.sum(F.when(F.col("_hit"), earned)), F.lit(0.0)).alias("hit_reward"),
    )
    rate = F.when(F.col("total_reward") != 0, F.col("hit_reward") / F.col("total_reward"))
    return totals.withColumn("hit_rate", rate)


def tune_gamma_and_depth(
    spark: SparkSession, tables_dir: str, train_until: str = HIT_RATE_TRAIN_UNTIL, model_path: str | None = None
) -> DataFrame:
    """Scores each discount and depth on the lines from ``train_until`` on, then refits the best
    setting on the whole log and writes that model to ``model_path``."""
    before, after = _counts_before_and_after(spark, tables_dir, train_until)
    rewards = _rewards(spark, tables_dir)
    store = new_run_dir(spark, "tuning")
    scores = tuning.score_settings(transitions.transition_probabilities(before), after, rewards, TUNED_GAMMAS, TUNED_DEPTHS, TOP_K, store)
    best = scores.where("best").first()
    model = values.fit_action_values(_edges(spark, tables_dir), rewards, best["gamma"], best["depth"], store=store)
    write_table(model, model_path or f"{store}/model")
    return scores


def publish_better_model(spark: SparkSession, tables_dir: str, model_path: str | None = None, train_until: str = HIT_RATE_TRAIN_UNTIL) -> DataFrame:
    """Compares the stored model with one of the lines before ``train_until`` on the lines after them,
    and writes the better one to ``model_path``."""
    before, after = _counts_before_and_after(spark, tables_dir, train_until)
    rewards = _rewards(spark, tables_dir)
    fresh = values.fit_action_values(transitions.transition_probabilities(before), rewards, GAMMA, DEPTH, store=new_run_dir(spark, "fresh-fit"))
    stored = _model(spark, tables_dir).groupBy("premise", "conclusion").agg(F.max("value").alias("value"))
    return publishing.publish_best({"stored": stored, "fresh": fresh}, after, rewards, model_path or new_run_dir(spark, "current-model"), TOP_K)


def train_store_models(spark: SparkSession, tables_dir: str, models_path: str | None = None) -> DataFrame:
    """One runner's model per store, all fitted together and each written as a model file of its own."""
    stores = tables.read_table(spark, tables_dir, "log_files").where(F.col("store_id").isNotNull()).select("file_name", "store_id")
    kept = _log(spark, tables_dir).where(kept_line()).join(broadcast_if_small(stores), "file_name")
    # A transaction's lines can lie in files of two stores.
    receipts = kept.select("seq", F.struct("store_id", "transactID").alias("receipt"), "itemID")
    pairs = transitions.adjacent_pairs(receipts, transaction="receipt", distinct_lines=True).withColumn("store_id", F.col("receipt.store_id"))
    edges = transitions.transition_probabilities(transitions.transition_counts(pairs, ["store_id"]), ["store_id"])
    fitted = values.fit_action_values(edges, None, GAMMA, RUNNER_DEPTH, store=new_run_dir(spark, "store-fits"), keys=("store_id",))
    models = materialize(fitted, "store-models")
    model_csv.export_models_by(models, "store_id", models_path or new_run_dir(spark, "models-by-store"))
    return models


def restore_fitted_training(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Saves a training chain, fits the loaded chain, saves that too and returns the loaded model's values."""
    folder = folder or new_run_dir(spark, "saved-training")
    chain = training_pipeline(depth=6, store=f"{folder}/levels", rewards=_rewards(spark, tables_dir), end_state=END_STATE, gamma=0.25, default_reward=2.0)
    chain.save(f"{folder}/chain")
    Pipeline.load(f"{folder}/chain").fit(_log(spark, tables_dir)).save(f"{folder}/fitted")
    return PipelineModel.load(f"{folder}/fitted").stages[-1].action_values


def best_item_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's best next item, and how many of five models that each leave out a fifth of the transactions agree."""
    return histories.best_item_stability(_kept(spark, tables_dir), 5, GAMMA, RUNNER_DEPTH, store=new_run_dir(spark, "stability"))


def next_items_after_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three items that most often follow each two items in a row, filled up with those that follow the last one."""
    return histories.next_items_after_two(_kept(spark, tables_dir), TOP_K)


def explain_greedy_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of items whose rewards add up to the value of each item's best next item."""
    return values.best_chains(_edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH, store=new_run_dir(spark, "chains"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs on at least 0.1% of receipts, and how much more often than by chance."""
    return baskets.bought_together(_kept(spark, tables_dir))


def session_gap_next_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-item pairs within receipts and across breaks of up to a minute at one register."""
    return baskets.session_gap_pairs(_log(spark, tables_dir).where(kept_line()))


def observed_action_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean discounted reward that transactions really earned after each step."""
    return values.observed_action_values(_kept(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH)


def refit_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rewarded depth-10 model of the whole log, made from the one before the last delivery
    day by computing only the states whose values that day could change."""
    log, rewards, run = _log(spark, tables_dir), _rewards(spark, tables_dir), new_run_dir(spark, "refit")
    before = log.where(delivery_day() < log.select(F.max(delivery_day())).scalar())
    refits.refit_action_values(transitions.edges_from_log(before), rewards, f"{run}/before", gamma=GAMMA, depth=DEPTH)
    return refits.refit_action_values(transitions.edges_from_log(log), rewards, f"{run}/now", f"{run}/before", GAMMA, DEPTH)


def resume_action_value_fit(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The rewarded depth-10 fit with every level persisted under ``store``; run again with
    the same ``store`` and tables after a stop, it resumes from the last finished level."""
    store = store or new_run_dir(spark, "resumable-fit")
    run = tables.content_name(_log(spark, tables_dir), _rewards(spark, tables_dir))
    folder = f"{store}/model-{run}"
    if is_complete(spark, folder):
        return spark.read.parquet(folder)
    model = values.fit_action_values(
        _edges(spark, tables_dir), _rewards(spark, tables_dir), GAMMA, DEPTH, store=store, every=1, run=run
    )
    return write_table(model, folder)


# ---------------------------------------------------------------- stored model and serving

def model_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.model_by_state(_model(spark, tables_dir))


def state_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.state_catalog(_model(spark, tables_dir))


def top_k_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.rank_actions(_model(spark, tables_dir), TOP_K)


def basket_next_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every transaction, the three best next items of the stored model that are not on it yet."""
    return policy.basket_next_items(_kept(spark, tables_dir), _model(spark, tables_dir), TOP_K)


def validate_model_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.validate_model(tables.model_import(spark, tables_dir))


def export_model_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the valid stored model as a model file and returns the file read back."""
    path = new_run_dir(spark, "model-csv")
    model_csv.export_model(_model(spark, tables_dir), path)
    return policy.valid_model(model_csv.read_model_text(spark, path))


def serve_greedy_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.greedy_slots(_requests(spark, tables_dir), _model(spark, tables_dir))


def serve_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded epsilon-greedy answers for every request, written to a table and read back."""
    answers = policy.epsilon_greedy(_requests(spark, tables_dir), _model(spark, tables_dir), SEED, EPSILON, ATTEMPTS)
    return write_table(answers, new_run_dir(spark, "recommendations"))


def explore_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = policy.greedy_slots(_requests(spark, tables_dir), _model(spark, tables_dir))
    return policy.explore_flags(slots, SEED, EPSILON)


def random_unused_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _model(spark, tables_dir)
    slots = policy.greedy_slots(_requests(spark, tables_dir), model)
    return policy.random_unused_states(slots, policy.state_catalog(model), SEED, EPSILON, ATTEMPTS)


def exploration_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.exploration_rate(_requests(spark, tables_dir), _model(spark, tables_dir), SEED, EPSILON, ATTEMPTS)


def recommendation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.recommendation_outcomes(_requests(spark, tables_dir), _model(spark, tables_dir))


def model_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.model_transform(_requests(spark, tables_dir), _model(spark, tables_dir))


def train_and_serve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the rewarded depth-10 model from the log, then answer every request greedily."""
    return policy.greedy_slots(_requests(spark, tables_dir), fitted_model(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best next item per premise in the stored and in a freshly fitted model."""
    old = values.greedy_action(_model(spark, tables_dir)).select("premise", F.col("conclusion").alias("old_best"))
    new = values.greedy_action(fitted_model(spark, tables_dir)).select("premise", F.col("conclusion").alias("new_best"))
    both = old.join(new, "premise", "full")
    same = F.col("old_best").isNotNull() & F.col("new_best").isNotNull() & (F.col("old_best") == F.col("new_best"))
    return both.select("premise", "old_best", "new_best", (~F.coalesce(same, F.lit(False))).alias("changed"))


def merge_model_by_premise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts a freshly fitted model into a stored copy of the imported model, keyed by premise."""
    from nextitem.plans.incremental import merge_model_table

    store = new_run_dir(spark, "stored-model")
    write_table(_model(spark, tables_dir), f"{store}/v0")
    fresh = fitted_model(spark, tables_dir)
    return merge_model_table(spark, store, fresh)


# ---------------------------------------------------------------- day-by-day runs

def incremental_transition_counts_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Transition counts merged into a stored table one delivery day at a time."""
    from nextitem.plans.incremental import incremental_transition_counts

    return incremental_transition_counts(spark, _log(spark, tables_dir), store or new_run_dir(spark, "daily-counts"))


def daily_model_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The rewarded depth-10 model refitted and published after every delivery day; the last one."""
    from nextitem.plans.incremental import daily_model_refresh as refresh

    return refresh(
        spark, _log(spark, tables_dir), _rewards(spark, tables_dir), store or new_run_dir(spark, "daily-model"),
        GAMMA, DEPTH,
    )
