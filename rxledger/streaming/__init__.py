"""Incremental, restartable versions of the claim reports over landing folders."""
