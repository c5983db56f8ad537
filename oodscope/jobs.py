"""Table-level jobs: each reads the named tables under a data root and returns a DataFrame.

Every job takes `(spark, root)`, where `root` holds one Parquet table per name
(`<root>/<table>.parquet`). Jobs are lazy: nothing runs until the caller
writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.functions.lineage import drop_copies
from oodscope.operators import features as fe
from oodscope.operators import gaussian as gs
from oodscope.operators import leaderboard as lb
from oodscope.operators import logit_detectors as ld
from oodscope.operators import metrics as mt
from oodscope.operators import neighbors as nb
from oodscope.operators import run_comparison as rc
from oodscope.operators import shaping as sh
from oodscope.operators import validation as va
from oodscope.operators.catalog import distinct_pairs
from oodscope.operators.gram import gram_scores as gram_job
from oodscope.operators.inference import network_features
from oodscope.plans import benchmarks as bm
from oodscope.plans import sweep as sw
from oodscope.plans.coverage import sample_coverage as coverage_job
from oodscope.plans.detector_sweep import detector_sweep
from oodscope.sources import images as im
from oodscope.sources import manifests as mf
from oodscope.sources.results import pack_scores
from oodscope.sources.tables import read_table
from oodscope.streaming.msp_alerts import streaming_msp_alerts as msp_alerts_job
from oodscope.streaming.run_metrics import streaming_run_metrics as run_metrics_job
from oodscope.streaming.saved_scoring import score_with_saved_detectors as saved_scoring_job
from oodscope.streaming.score_ingest import streaming_score_ingest as score_ingest_job


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Leaderboard and analytics over stored results.

def build_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Runs labelled by method and shaping flags, ranked by mean near-OOD AUROC."""
    return lb.leaderboard(_t(spark, root, "run_results"))


def best_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Best run per (model, method label, layer pack), ranked per ID dataset."""
    return lb.best_per_config(build_leaderboard(spark, root))


def filter_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard narrowed by the default model/label/pack lists and search."""
    return lb.filter_leaderboard(build_leaderboard(spark, root))


def leaderboard_facets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct facet values with total and shown run counts."""
    board = build_leaderboard(spark, root)
    return lb.leaderboard_facets(board, lb.filter_leaderboard(board))


def pareto_front(spark: SparkSession, root: str) -> DataFrame:
    """Near/far AUROC points not beaten on both axes."""
    return lb.pareto_front(build_leaderboard(spark, root))


def method_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of each label's best AUROC across models."""
    return lb.method_distribution(build_leaderboard(spark, root))


def method_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Label x model matrix of the best run's mean AUROC, long form."""
    return lb.method_model_matrix(build_leaderboard(spark, root))


def model_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rho between models over method labels."""
    return lb.model_rank_correlation(build_leaderboard(spark, root))


def method_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rho between method labels over models."""
    return lb.method_rank_correlation(build_leaderboard(spark, root))


def shaping_impact(spark: SparkSession, root: str) -> DataFrame:
    """AUROC gain of each shaping mode over the unshaped method."""
    return lb.shaping_impact(build_leaderboard(spark, root))


def layer_pack_impact(spark: SparkSession, root: str) -> DataFrame:
    """AUROC gain of partial/full layer packs over the penultimate layer."""
    return lb.layer_pack_impact(build_leaderboard(spark, root))


def impact_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of shaping gains with overall 1% and 99% quantiles."""
    return lb.impact_distribution(shaping_impact(spark, root))


def method_rank_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each method's rank among methods across models."""
    return lb.method_rank_stats(build_leaderboard(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run near/far means of every metric and the harmonic AUROC."""
    return lb.run_summary(_t(spark, root, "run_results"))


def run_details(spark: SparkSession, root: str) -> DataFrame:
    """Board rows with hyper-parameters as text and fitted layers."""
    results = _t(spark, root, "run_results")
    return lb.run_details(lb.leaderboard(results), results)


def ood_dataset_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Spread of stored AUROC per OOD dataset and its best run."""
    return lb.ood_dataset_difficulty(_t(spark, root, "run_results"))


# Metrics from per-sample scores.

def _score_tables(spark, root):
    return (_t(spark, root, "run_scores"), _t(spark, root, "sweep_runs"),
            _t(spark, root, "ood_benchmarks"))


def evaluate_scores(spark: SparkSession, root: str) -> DataFrame:
    """AUROC, TPR@5%FPR, FPR@95%TPR and AP per (run, OOD dataset)."""
    return mt.evaluate_scores(*_score_tables(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC operating points per (run, OOD dataset, threshold)."""
    return mt.roc_curve(*_score_tables(spark, root))


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Validation-half and test-half metrics per (run, OOD dataset)."""
    return mt.holdout_evaluation(*_score_tables(spark, root))


def approx_auroc(spark: SparkSession, root: str) -> DataFrame:
    """Screening AUROC over quantized scores."""
    return mt.approx_auroc(*_score_tables(spark, root))


def conformal_pvalues(spark: SparkSession, root: str) -> DataFrame:
    """Test-score p-values against each run's ID validation scores."""
    return mt.conformal_pvalues(_t(spark, root, "run_scores"), _t(spark, root, "sweep_runs"))


def alarm_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Each run's threshold at 5% false alarms and the alarm rates it gives."""
    return rc.alarm_threshold_report(*_score_tables(spark, root))


def runs_tied_with_best(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose AUROC can't be told from the best run's, per ID and OOD dataset."""
    return rc.runs_tied_with_best(*_score_tables(spark, root))


def streaming_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC metrics of each run, kept current as its scores arrive."""
    return run_metrics_job(spark, root)


# Validation.

def validate_activations(spark: SparkSession, root: str) -> DataFrame:
    """Rejected activation rows with the first failing reason."""
    return va.activation_rejects(_t(spark, root, "activations"))


def validate_logits(spark: SparkSession, root: str) -> DataFrame:
    """Rejected logit rows with the first failing reason."""
    return va.logit_rejects(_t(spark, root, "logit_rows"), _t(spark, root, "dataset_splits"))


# Logit detectors.

def _valid_logits(spark, root):
    return va.valid_logits(_t(spark, root, "logit_rows"), _t(spark, root, "dataset_splits"))


def msp_scores(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-softmax-probability score per exported logit row."""
    return ld.logit_scores(_valid_logits(spark, root), "msp")


def mls_scores(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-logit score per exported logit row."""
    return ld.logit_scores(_valid_logits(spark, root), "mls")


def energy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Energy score per exported logit row."""
    return ld.logit_scores(_valid_logits(spark, root), "energy")


def entropy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Predictive-entropy score per exported logit row."""
    return ld.logit_scores(_valid_logits(spark, root), "entropy")


def gen_scores(spark: SparkSession, root: str) -> DataFrame:
    """GEN scores per exported logit row and k."""
    return ld.gen_scores(_valid_logits(spark, root))


# Benchmarks and accuracy.

def logit_detector_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which feature model and logit detector best separate near and far OOD."""
    return bm.logit_detector_benchmark(
        spark, _t(spark, root, "activations"), _t(spark, root, "layer_packs"),
        _t(spark, root, "classifier_heads"), _t(spark, root, "ood_benchmarks"))


def logit_export_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Near/far AUROC of five detectors on exported logits."""
    return bm.logit_export_benchmark(_t(spark, root, "logit_rows"),
                                     _t(spark, root, "dataset_splits"),
                                     _t(spark, root, "ood_benchmarks"))


def classifier_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Top-1 and top-5 accuracy of every classifier on its ID test split."""
    return bm.classifier_accuracy(
        spark, _t(spark, root, "logit_rows"), _t(spark, root, "activations"),
        _t(spark, root, "classifier_heads"), _t(spark, root, "layer_packs"),
        _t(spark, root, "dataset_splits"))


def accuracy_vs_ood(spark: SparkSession, root: str) -> DataFrame:
    """ID accuracy against best near-OOD AUROC per model, with rho and a line."""
    return bm.accuracy_vs_ood(build_leaderboard(spark, root), classifier_accuracy(spark, root))


# Feature tables.

def head_logits(spark: SparkSession, root: str) -> DataFrame:
    """Class logits of every feature model's valid last-layer rows."""
    return fe.head_logits(spark, fe.last_layer_rows(_t(spark, root, "activations"),
                                                    _t(spark, root, "layer_packs")),
                          _t(spark, root, "classifier_heads"))


def pool_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature maps reduced to vectors by channel or token means."""
    return fe.pool_features(_t(spark, root, "activations"))


def select_pack_layers(spark: SparkSession, root: str) -> DataFrame:
    """Activation rows that belong to each layer pack, with their position."""
    return fe.select_pack_layers(_t(spark, root, "activations"), _t(spark, root, "layer_packs"))


# Profiling.

def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean time and memory change per (method, implementation, phase)."""
    costs = drop_copies(_t(spark, root, "cost_samples"), "profile_id")
    return costs.groupBy("method", "implementation", "phase").agg(
        F.count(F.lit(1)).alias("n"), F.avg("time_s").alias("mean_time_s"),
        F.avg("delta_mem_mib").alias("mean_delta_mem_mib"),
        F.avg("peak_mem_mib").alias("mean_peak_mem_mib"))


PROFILE_SUMMARY_SQL = """
SELECT method, implementation, phase, count(*) AS n, avg(time_s) AS mean_time_s,
  avg(delta_mem_mib) AS mean_delta_mem_mib, avg(peak_mem_mib) AS mean_peak_mem_mib
FROM (SELECT DISTINCT ON (profile_id) * FROM cost_samples) GROUP BY ALL
"""


# Manifests and samples.



def _samples(spark, root):
    return mf.ingest_manifests(_t(spark, root, "manifest_lines"), _t(spark, root, "dataset_splits"))


def ingest_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples parsed from every catalogued manifest."""
    return _samples(spark, root)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Samples per (dataset, split, label) and their share."""
    return mf.class_balance(_samples(spark, root))


def head_limit_samples(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 kept samples of each manifest."""
    return mf.head_limit_samples(mf.samples_with_manifest(_t(spark, root, "manifest_lines"),
                                                          _t(spark, root, "dataset_splits")), 1000)


def soft_labels(spark: SparkSession, root: str) -> DataFrame:
    """One-hot or uniform soft labels for parsed samples."""
    return mf.soft_labels(_samples(spark, root), _t(spark, root, "dataset_splits"))


def benchmark_roles(spark: SparkSession, root: str) -> DataFrame:
    """ID, near or far role of every test sample per ID dataset."""
    return mf.benchmark_roles(_samples(spark, root), _t(spark, root, "ood_benchmarks"))


def balanced_fit_subset(spark: SparkSession, root: str) -> DataFrame:
    """Seeded class-balanced subset of ID training samples (200 per class, 200,000 total)."""
    return mf.balanced_fit_subset(_samples(spark, root), _t(spark, root, "dataset_splits"),
                                  per_class=200, max_samples=200_000, seed=0)


# Sweep bookkeeping.

def resume_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Registry runs whose stored results are missing or incomplete."""
    return sw.resume_sweep(_t(spark, root, "sweep_runs"), _t(spark, root, "run_results"),
                           _t(spark, root, "ood_benchmarks"))


def sweep_progress(spark: SparkSession, root: str) -> DataFrame:
    """Complete, incomplete, missing and scored runs per ID dataset and method."""
    return sw.sweep_progress(_t(spark, root, "sweep_runs"), _t(spark, root, "run_results"),
                             _t(spark, root, "ood_benchmarks"), _t(spark, root, "run_scores"))


def flatten_run_params(spark: SparkSession, root: str) -> DataFrame:
    """One row per (run, init parameter) with its JSON value text."""
    return sw.flatten_run_params(_t(spark, root, "sweep_runs"))


def pack_score_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One ordered score array per (run, dataset, split)."""
    return pack_scores(_t(spark, root, "run_scores"))


def upsert_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored results with re-evaluated runs replaced by their new rows."""
    return sw.upsert_run_results(_t(spark, root, "run_results"), evaluate_scores(spark, root))


def holdout_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each method's run chosen on validation halves, with its test AUROC."""
    return sw.holdout_model_selection(*_score_tables(spark, root))


def expand_method_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (ID dataset, model, pack, method, parameters) run of the sweep grid."""
    heads = _t(spark, root, "classifier_heads").select("id_dataset", "model").distinct()
    logit_models = _t(spark, root, "logit_rows").select("id_dataset", "model").distinct()
    models = (heads.withColumn("family", F.lit("feature"))
              .unionByName(logit_models.join(heads, on=["id_dataset", "model"], how="left_anti")
                           .withColumn("family", F.lit("logit"))))
    return sw.expand_method_grid(spark, _t(spark, root, "ood_benchmarks"), models,
                                 _t(spark, root, "layer_packs"))


# Shaping.

def react_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Exact ReAct clipping thresholds per model and quantile level."""
    return sh.react_threshold(_t(spark, root, "activations"), _t(spark, root, "layer_packs"))


def approx_react_threshold(spark: SparkSession, root: str) -> DataFrame:
    """ReAct thresholds within a small rank error. Selection is exact at the same cost, so it serves here too."""
    return react_threshold(spark, root)


def _shaped(spark, root, mode):
    return sh.shaped_energy_scores(spark, _t(spark, root, "activations"),
                                   _t(spark, root, "layer_packs"),
                                   _t(spark, root, "classifier_heads"), mode)


def react_energy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Energy after ReAct clipping, per row and level."""
    return _shaped(spark, root, "react")


def ash_energy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Energy after ASH pruning and rescaling, per row and level."""
    return _shaped(spark, root, "ash")


def scale_energy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Energy after SCALE rescaling, per row and level."""
    return _shaped(spark, root, "scale")


# Feature detectors.



def _feat(spark, root):
    return _t(spark, root, "activations"), _t(spark, root, "layer_packs")


def mahalanobis_scores(spark: SparkSession, root: str) -> DataFrame:
    """Smallest class Mahalanobis distance under a shared covariance."""
    return gs.mahalanobis_scores(spark, *_feat(spark, root), _t(spark, root, "dataset_splits"))


def rmds_scores(spark: SparkSession, root: str) -> DataFrame:
    """Relative Mahalanobis distance."""
    return gs.rmds_scores(spark, *_feat(spark, root), _t(spark, root, "dataset_splits"))


def she_scores(spark: SparkSession, root: str) -> DataFrame:
    """Simplified Hopfield energy."""
    return gs.she_scores(spark, *_feat(spark, root), _t(spark, root, "classifier_heads"))


def vim_scores(spark: SparkSession, root: str) -> DataFrame:
    """Virtual-logit matching scores per principal-variance level."""
    return gs.vim_scores(spark, *_feat(spark, root), _t(spark, root, "classifier_heads"))


def odin_scores(spark: SparkSession, root: str) -> DataFrame:
    """ODIN scores per temperature and step size."""
    return gs.odin_scores(spark, *_feat(spark, root), _t(spark, root, "classifier_heads"))


def feature_perturbation(spark: SparkSession, root: str) -> DataFrame:
    """Perturbed Mahalanobis, relative Mahalanobis and Hopfield-energy scores."""
    return gs.feature_perturbation(spark, *_feat(spark, root), _t(spark, root, "dataset_splits"),
                                   _t(spark, root, "classifier_heads"))


def class_gaussian_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-class means and counts of ID training features for every 'full'-pack layer."""
    return gs.class_gaussian_fit(*_feat(spark, root), _t(spark, root, "dataset_splits"))


def pca_subspace(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues and principal dimensions of ID training features per model."""
    return gs.pca_subspace(spark, *_feat(spark, root))


def dknn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Distance to the k-th nearest normalised ID training vector."""
    return nb.dknn_scores(spark, *_feat(spark, root))


def fisher_pack_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fisher combination of per-layer kNN p-values over each layer pack."""
    return nb.fisher_pack_scores(spark, *_feat(spark, root))


# Streams.

def streaming_score_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Arriving scores ingested exactly once into a score store."""
    return score_ingest_job(spark, root)


def streaming_msp_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly row and low-confidence counts over arriving logit rows."""
    return msp_alerts_job(spark, root)


def score_with_saved_detectors(spark: SparkSession, root: str) -> DataFrame:
    """Scores and alarms of arriving samples, from detectors that were fitted and saved before."""
    return saved_scoring_job(spark, root)


# Images.

def _prepared_images(spark, root, samples):
    """Tensors of those `samples` that a benchmark uses; no other image is decoded."""
    constants = _t(spark, root, "image_constants")
    own = constants.select("id_dataset", F.col("id_dataset").alias("dataset"))
    other = distinct_pairs(_t(spark, root, "ood_benchmarks")).select("id_dataset", F.col("ood_dataset").alias("dataset"))
    uses = F.broadcast(own.unionByName(other).distinct())
    used = samples.alias("s").join(uses.alias("u"), F.expr(
        "s.dataset = u.dataset AND (s.split = 'test' OR u.dataset = u.id_dataset)"), "left_semi")
    images = im.ingest_images(used, _t(spark, root, "image_blobs"))
    return im.preprocess_images(images.join(uses, on="dataset").where("split = 'test' OR dataset = id_dataset"), constants)


def ingest_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded RGB pixels per sample, with missing and broken files marked."""
    return im.ingest_images(_samples(spark, root), _t(spark, root, "image_blobs")).drop("path")


def cross_split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Identical image files shared between (dataset, split) pairs."""
    return im.cross_split_overlap(_samples(spark, root), _t(spark, root, "image_blobs"))


def preprocess_images(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tensors of every benchmark image under each ID dataset's constants.

    Each ID dataset's own images and the test images of its paired OOD datasets
    are prepared with the ID dataset's constants.
    """
    return _prepared_images(spark, root, _samples(spark, root))


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Every layer's output for every benchmark image, under the networks of its ID dataset."""
    return network_features(preprocess_images(spark, root), _t(spark, root, "network_weights"))


def image_ood_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """How well classifiers and logit detectors do straight from image files."""
    samples = _samples(spark, root).where("split = 'test'")
    return bm.image_ood_benchmark(_prepared_images(spark, root, samples), _t(spark, root, "network_weights"),
                                  samples, _t(spark, root, "ood_benchmarks"))


def layer_pooling_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which stored layer and pooling best separates OOD samples."""
    return bm.layer_pooling_benchmark(spark, _t(spark, root, "activations"), _t(spark, root, "ood_benchmarks"))


def sample_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Expected, covered, missing and extra samples per model and dataset split."""
    return coverage_job(_samples(spark, root), _t(spark, root, "activations"),
                        _t(spark, root, "layer_packs"), _t(spark, root, "ood_benchmarks"))


def gram_scores(spark: SparkSession, root: str) -> DataFrame:
    """Gram-matrix deviation per scored sample."""
    return gram_job(spark, *_feat(spark, root), _t(spark, root, "classifier_heads"))


def run_detector_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every unfinished registry run the sweep computes, per OOD dataset."""
    _, metrics = detector_sweep(
        spark, _t(spark, root, "sweep_runs"), _t(spark, root, "run_results"),
        _t(spark, root, "ood_benchmarks"), _t(spark, root, "activations"),
        _t(spark, root, "layer_packs"), _t(spark, root, "classifier_heads"),
        _t(spark, root, "logit_rows"), _t(spark, root, "dataset_splits"))
    return metrics


def approx_dknn_scores(spark: SparkSession, root: str) -> DataFrame:
    """10th-neighbour distance from inverted-file search."""
    return nb.approx_dknn_scores(spark, *_feat(spark, root))


def method_cost_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each method's best AUROC beside its profiled time per implementation."""
    return lb.method_cost_quality(build_leaderboard(spark, root), _t(spark, root, "cost_samples"))
