SELECT * FROM {resent_files}
