"""Structured Streaming jobs: inbox intake, late corrections, live daily
totals and a live load audit. Each keeps a checkpoint, so a restart resumes
where it stopped, and each micro-batch's effect is idempotent, so a replayed
micro-batch changes nothing."""
