"""Batch jobs: curation, reports, recommendation metrics, cart counts, segmentation."""
