"""End-to-end jobs (`jobs`) and the same jobs run over a folder of the feed's tables (`runs`)."""
