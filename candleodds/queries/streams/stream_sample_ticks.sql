SELECT * FROM ${sample_ticks}
