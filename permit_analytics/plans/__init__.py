"""Jobs: each reads the input tables of a data folder and returns one result DataFrame.

``Stages`` builds the shared chain (tagging, inspections, durations, measured permits, contractor features) once
per job, so a job that needs several stages plans them over the same scans.
"""
