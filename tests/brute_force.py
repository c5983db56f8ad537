"""Brute-force NumPy versions of the detectors, straight from their definitions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def valid_activations(root: str) -> pd.DataFrame:
    a = load(root, "activations").drop_duplicates("feat_id")

    def ok(row):
        v = row["activation"]
        if v is None:
            return False
        if len(v) != int(np.prod(row["shape"])):
            return False
        return bool(np.all(np.isfinite(np.asarray(v, dtype=np.float64))))

    return a[a.apply(ok, axis=1)].copy()


def scored_layer(root: str) -> dict:
    p = load(root, "layer_packs")
    p = p[(p.layer_pack == "full") & p.layer.notna()]
    return {m: g.sort_values("pos").layer.iloc[-1] for m, g in p.groupby("model")}


def last_layer(root: str) -> pd.DataFrame:
    a = valid_activations(root)
    sl = scored_layer(root)
    return a[a.apply(lambda r: sl.get(r["model"]) == r["layer"], axis=1)].copy()


def heads(root: str) -> dict:
    h = load(root, "classifier_heads").drop_duplicates(["id_dataset", "model", "class"])
    out = {}
    for key, g in h.groupby(["id_dataset", "model"]):
        g = g.sort_values("class")
        out[key] = (np.vstack(g.weights.values).astype(np.float64), g.bias.values.astype(np.float64))
    return out


def num_classes(root: str) -> dict:
    s = load(root, "dataset_splits")
    s = s[s.num_classes.notna()]
    return s.groupby("dataset").num_classes.max().astype(int).to_dict()


def mat(rows: pd.DataFrame) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in rows.activation.values])


def fit_and_scored(rows: pd.DataFrame):
    fit = rows[(rows.split == "train") & (rows.dataset == rows.id_dataset)]
    scored = rows[rows.split.isin(["val", "test"])]
    return fit, scored


def mahalanobis(root: str, relative: bool = False, eps: float = 0.0) -> dict:
    rows = last_layer(root)
    C = num_classes(root)
    out = {}
    for (ids, model), g in rows.groupby(["id_dataset", "model"]):
        fit, scored = fit_and_scored(g)
        cls = fit[(fit.label >= 0) & (fit.label < C[ids])]
        if cls.empty or scored.empty:
            continue
        X = mat(cls)
        labels = cls.label.values
        classes = sorted(set(labels))
        mus = np.vstack([X[labels == c].mean(0) for c in classes])
        D = X - mus[[classes.index(y) for y in labels]]
        P = np.linalg.pinv(D.T @ D / len(X), rcond=1e-10)
        Q = mat(scored)
        F = mat(fit)
        mu0 = F.mean(0)
        P0 = np.linalg.pinv((F - mu0).T @ (F - mu0) / len(F), rcond=1e-10)
        if eps:  # each entry moves by eps against the slope of the row's own score
            nearest = np.stack([np.einsum("ij,jk,ik->i", Q - m, P, Q - m) for m in mus], axis=1).argmin(1)
            slope = np.vstack([2 * P @ (q - mus[c]) - relative * 2 * P0 @ (q - mu0) for q, c in zip(Q, nearest)])
            Q = Q - eps * np.sign(slope)
        md = np.stack([np.einsum("ij,jk,ik->i", Q - m, P, Q - m) for m in mus], axis=1).min(1)
        if relative:
            md = md - np.einsum("ij,jk,ik->i", Q - mu0, P0, Q - mu0)
        out.update(dict(zip(scored.feat_id.values, md)))
    return out


def dknn(root: str, ks=(1, 10, 50, 100)) -> dict:
    rows = last_layer(root)
    out = {}

    def norm(X):
        n = np.linalg.norm(X, axis=1, keepdims=True)
        return X / np.where(n > 0, n, 1)

    for _, g in rows.groupby(["id_dataset", "model"]):
        fit, scored = fit_and_scored(g)
        if scored.empty:
            continue
        Q = norm(mat(scored))
        B = norm(mat(fit)) if len(fit) else np.zeros((0, Q.shape[1]))
        D = np.sqrt(((Q[:, None, :] - B[None, :, :]) ** 2).sum(-1))
        D.sort(axis=1)
        for i, fid in enumerate(scored.feat_id.values):
            for k in ks:
                out[(fid, k)] = D[i, k - 1] if B.shape[0] >= k else None
    return out


def energy(Z: np.ndarray) -> np.ndarray:
    m = Z.max(1)
    return -(m + np.log(np.exp(Z - m[:, None]).sum(1)))


def shaped_energy(root: str, mode: str, levels=(0.85, 0.9, 0.95, 0.99)) -> dict:
    rows = last_layer(root)
    H = heads(root)
    out = {}
    for key, g in rows.groupby(["id_dataset", "model"]):
        if key not in H:
            continue
        W, b = H[key]
        fit, scored = fit_and_scored(g)
        X = mat(scored)
        for q in levels:
            if mode == "react":
                t = np.quantile(mat(fit).ravel(), q)
                Hs = np.minimum(X, t)
            else:
                d = X.shape[1]
                k = max(1, d - int(np.floor(d * q + 0.5)))
                Hs = np.zeros_like(X)
                for i, x in enumerate(X):
                    idx = sorted(range(d), key=lambda j: (-x[j], j))[:k]
                    T = x[idx].sum()
                    f = 1.0 if T == 0 else np.exp(x.sum() / T)
                    if mode == "scale":
                        Hs[i] = x * f
                    else:
                        Hs[i, idx] = x[idx] * f
            e = energy(Hs @ W.T + b)
            out.update({(fid, q): v for fid, v in zip(scored.feat_id.values, e)})
    return out


def odin(root: str) -> dict:
    rows = last_layer(root)
    H = heads(root)
    out = {}
    for key, g in rows.groupby(["id_dataset", "model"]):
        if key not in H:
            continue
        W, b = H[key]
        _, scored = fit_and_scored(g)
        for fid, x in zip(scored.feat_id.values, mat(scored)):
            z = W @ x + b
            y = int(np.argmax(z))
            for T in (1, 10, 100, 1000):
                p = np.exp(z / T - (z / T).max())
                p /= p.sum()
                grad = W[y] - p @ W
                for e in (0.0014, 0.0028):
                    z2 = W @ (x + e * np.sign(grad)) + b
                    p2 = np.exp(z2 / T - (z2 / T).max())
                    out[(fid, f"T={T},eps={e}")] = -(p2 / p2.sum()).max()
    return out


def vim(root: str, levels=(0.9, 0.95, 0.99)) -> dict:
    rows = last_layer(root)
    H = heads(root)
    out = {}
    for key, g in rows.groupby(["id_dataset", "model"]):
        if key not in H:
            continue
        W, b = H[key]
        fit, scored = fit_and_scored(g)
        F = mat(fit)
        o = F.mean(0)
        w, V = np.linalg.eigh((F - o).T @ (F - o) / len(F))
        order = np.argsort(w)[::-1]
        w, V = w[order], V[:, order]
        Q = mat(scored)
        for r in levels:
            cs = np.cumsum(w)
            rank = int((w > 1e-10 * w[0]).sum())
            P = V[:, :min(rank - 1, int(np.nonzero(cs >= r * w.sum())[0][0]) + 1)]

            def res(X):
                C = X - o
                return np.linalg.norm(C - C @ P @ P.T, axis=1)

            fit_res = res(F).sum()
            alpha = (F @ W.T + b).max(1).sum() / fit_res
            s = alpha * res(Q) + energy(Q @ W.T + b)
            out.update({(fid, r): v for fid, v in zip(scored.feat_id.values, s)})
    return out


def she(root: str, eps: float = 0.0) -> dict:
    rows = last_layer(root)
    H = heads(root)
    out = {}
    for key, g in rows.groupby(["id_dataset", "model"]):
        if key not in H:
            continue
        W, b = H[key]
        fit, scored = fit_and_scored(g)
        F = mat(fit)
        pf = np.argmax(F @ W.T + b, axis=1)
        means = {c: F[(pf == c) & (fit.label.values == c)].mean(0)
                 for c in set(pf) if ((pf == c) & (fit.label.values == c)).any()}
        Q = mat(scored)
        pq = np.argmax(Q @ W.T + b, axis=1)
        for fid, x, c in zip(scored.feat_id.values, Q, pq):
            out[fid] = -((x + eps * np.sign(means[c])) @ means[c]) if c in means else None
    return out


def pooled(v, shape) -> np.ndarray:
    a = np.asarray(v, dtype=np.float64)
    if len(shape) == 1:
        return a
    if len(shape) == 2:
        return a.reshape(shape[0], shape[1]).mean(axis=0)
    return a.reshape(shape[0], -1).mean(axis=1)


def gaussian_pack(root: str, pack: str, relative: bool) -> dict:
    """Per-layer (relative) Mahalanobis on pooled features, Fisher-combined over the pack."""
    a = valid_activations(root)
    p = load(root, "layer_packs")
    p = p[(p.layer_pack == pack) & p.layer.notna()].drop_duplicates(["model", "layer"])
    C = num_classes(root)
    layer_scores = {}
    for (ids, model, layer), g in a.groupby(["id_dataset", "model", "layer"]):
        if not ((p.model == model) & (p.layer == layer)).any():
            continue
        X = np.vstack([pooled(v, s) for v, s in zip(g["activation"], g["shape"])])
        fit = ((g.split == "train") & (g.dataset == g.id_dataset)).values
        cls = fit & (g.label.values >= 0) & (g.label.values < C[ids])
        if not cls.any():
            continue
        labels = g.label.values[cls]
        classes = sorted(set(labels))
        mus = np.vstack([X[cls][labels == c].mean(0) for c in classes])
        D = X[cls] - mus[[classes.index(y) for y in labels]]
        P = np.linalg.pinv(D.T @ D / len(D), rcond=1e-10)
        md = np.stack([np.einsum("ij,jk,ik->i", X - m, P, X - m) for m in mus], 1).min(1)
        if relative:
            F = X[fit]
            mu0 = F.mean(0)
            P0 = np.linalg.pinv((F - mu0).T @ (F - mu0) / len(F), rcond=1e-10)
            md = md - np.einsum("ij,jk,ik->i", X - mu0, P0, X - mu0)
        for row, s in zip(g.itertuples(), md):
            if row.split in ("val", "test"):
                layer_scores[(ids, model, layer, row.dataset, row.split, row.sample_id, row.feat_id)] = s
    out = {}
    by_pack = p.groupby("model").layer.apply(list).to_dict()
    cal = {}
    for (ids, model, layer, ds, split, sid, fid), s in layer_scores.items():
        if split == "val" and ds == ids:
            cal.setdefault((ids, model, layer), []).append(s)
    samples = {}
    for (ids, model, layer, ds, split, sid, fid), s in layer_scores.items():
        key = (ids, model, layer, ds, split, sid)
        if key not in samples or fid < samples[key][0]:
            samples[key] = (fid, s)
    per_sample = {}
    for (ids, model, layer, ds, split, sid), (_, s) in samples.items():
        c = np.asarray(cal.get((ids, model, layer), []))
        pval = (1 + (c >= s).sum()) / (len(c) + 1)
        per_sample.setdefault((ids, model, split, sid), {})[layer] = (s, pval, ds)
    for (ids, model, split, sid), d in per_sample.items():
        layers = by_pack.get(model, [])
        if not layers or any(l_ not in d for l_ in layers):
            continue
        if len(layers) == 1:
            out[(ids, model, sid, split)] = d[layers[0]][0]
        else:
            out[(ids, model, sid, split)] = -2 * sum(np.log(d[l_][1]) for l_ in layers)
    return out
