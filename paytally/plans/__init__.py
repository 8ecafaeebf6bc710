"""Named jobs: each builds one published table from the typed inputs."""
