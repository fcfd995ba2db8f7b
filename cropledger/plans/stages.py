"""Run pipeline stages in order, skipping those whose output is up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from cropledger.errors import InputError
from cropledger.sources.scratch import scratch_scope
from cropledger.sources.store import Store

log = logging.getLogger(__name__)


def run_stages(
    store: Store,
    stages: Mapping[str, Callable[[], object]],
    input_version: str,
    only: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> None:
    """Run all incomplete or stale stages, or force a run of just the stage named by ``only``.

    Each stage's output is committed together with its input version, so an interrupted run resumes
    after the last completed stage. New input, a change to a stage's ``settings`` or a rerun of a
    stage invalidates all downstream stages.
    """
    if only is not None and only not in stages:
        raise InputError(f"there is no stage '{only}'; choose from {', '.join(stages)}")
    for name, stage in stages.items():
        checkpoint_key = f"stage_{name}"
        fingerprint = f"{input_version}/{(settings or {}).get(name)}"
        is_up_to_date = (
            store.notes.get(checkpoint_key, {}).get("made_from") == fingerprint
        )
        if is_up_to_date and name != only:
            log.info("stage %s is up to date", name)
        elif only in (None, name):
            with scratch_scope(store.spark), store.commit():
                stage()
                store.note(
                    checkpoint_key, {"made_from": fingerprint, "version": uuid4().hex}
                )
        else:
            raise InputError(f"stage '{name}' must be run before stage '{only}'")
        if name == only:
            return
        input_version = store.notes[checkpoint_key]["version"]


def invalidate_stage(store: Store, name: str) -> None:
    """Mark a stage as stale because its output was built from a different input."""
    store.note(f"stage_{name}", {})
